"""Queries that run each operator over a full corpus table, returning digests in place of large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from pitchmart.llm import bpe, packing
from pitchmart.llm.corpus import (
    BYTE_BPE_FILE,
    PIECE_BPE_FILE,
    read_documents,
    read_pages,
    get_tokenizer_path,
)
from pitchmart.llm.exact_dedup import mark_exact_duplicates
from pitchmart.llm.html_extraction import extract_main_text, fit_token_weights
from pitchmart.llm.jaccard_join import near_duplicate_components
from pitchmart.llm.language_id import fit_language_model, identify_languages
from pitchmart.llm.secret_scan import DETECTORS, scan_secrets
from pitchmart.llm.shingles import SimilarityConfig
from pitchmart.llm.token_counts import count_tokens
from pitchmart.llm.warc import read_warc, write_warc
from pitchmart.storage.scratch import new_scratch_path

# Reference DuckDB query for the expected result of `exact_duplicates`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    window: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token IDs."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    chunks_df = packing.split_into_chunks(
        bpe.encode(docs, get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)),
        window,
        end_id=0,
    )
    checksums_df = chunks_df.select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(checksums_df, window, packing.estimate_pool_count(docs))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length, using weights fitted on pages with explicit article markup."""
    pages = read_pages(spark, data_dir).select("page_id", "url", "html")
    extracted_df = extract_main_text(pages, fit_token_weights(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds `limit`."""
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    docs = read_documents(spark, data_dir).select("doc_id", "text", n_bytes)
    counts_df = count_tokens(docs, get_tokenizer_path(PIECE_BPE_FILE, tokenizer_dir))
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's shingle count and the minimum ID in its connected component of near-duplicates."""
    return near_duplicate_components(
        read_documents(spark, data_dir), SimilarityConfig(words, threshold)
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC, to shared scratch storage by default, and read back each record's metadata."""
    warc_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(read_pages(spark, data_dir), warc_dir)
    records_df = read_warc(spark, warc_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong finding counts by kind, a digest of their spans, and a list of all spans.

    A strong finding spans the full regex match, so for an assignment it includes the key name.
    """
    kinds = lit([detector.kind for detector in DETECTORS])

    def to_finding(span: Column) -> Column:
        start = when(span.strong, span.match_start).otherwise(span.start)
        other_fields = (span[name].alias(name) for name in ("kind", "end", "strong"))
        return struct(
            start.alias("start"),
            array_position(kinds, span.kind).alias("rank"),
            *other_fields,
        )

    def count_findings(kind: str) -> Column:
        return (
            array_size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    scanned_df = scan_secrets(read_documents(spark, data_dir).select("doc_id", "text"))
    return scanned_df.withColumn(
        "secrets", sort_array(transform("secrets", to_finding))
    ).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("secrets", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, folds: int = 4, held_out_fold: int = 2
) -> DataFrame:
    """Return each document's predicted language and language span count. One fold is held out from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % folds == held_out_fold
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", coalesce(is_held_out, lit(False))
    )
    model = fit_language_model(docs.where(~col("held_out")))
    predictions_df = identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        array_size("lang_spans").alias("n_spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the ID retained from its duplicate group, the group size and a text digest."""
    marked_df = mark_exact_duplicates(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token IDs and decoded text."""
    tokenizer_path = get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    encoded_df = bpe.encode(
        read_documents(spark, data_dir).select("doc_id", "text"), tokenizer_path
    ).drop("text")
    return bpe.decode(encoded_df, tokenizer_path).select(
        "doc_id",
        bpe.count_token_ids("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )
