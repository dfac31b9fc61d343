"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema.
Each stage fits any model or statistics it needs on its own input, and all stages accept an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from pitchmart.llm.corpus import BYTE_BPE_FILE, read_documents, get_tokenizer_path
from pitchmart.llm.exact_dedup import drop_exact_duplicates
from pitchmart.llm.jaccard_join import drop_near_duplicates
from pitchmart.llm.language_id import fit_language_model, filter_by_language_score
from pitchmart.llm.packing import pack_documents
from pitchmart.llm.secret_scan import redact_secrets
from pitchmart.llm.shingles import SimilarityConfig
from pitchmart.session import build_session
from pitchmart.storage.scratch import shuffle_cleanup, spill
from pitchmart.storage.tables import replace_table

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(words=5, threshold=0.8)
SEQUENCE_LENGTH = 1024


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the `lang` column."""
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every part of each credential and update `n_chars` for modified texts. No documents are dropped."""
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence, its token ids and their checksum."""
    chunks = pack_documents(docs, get_tokenizer_path(BYTE_BPE_FILE), SEQUENCE_LENGTH)
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with shuffle_cleanup(spark):
            docs = spill(result)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the packed chunks to a table."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where to store the packed pieces")
    args = parser.parse_args()
    replace_table(run(build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
