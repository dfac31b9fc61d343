from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from pitchmart.llm.corpus import PIECE_BPE_FILE, get_tokenizer_path
from pitchmart.llm.token_counts import MAX_VECTORIZED_LENGTH, count_tokens
from tests.llm.samples import documents, collect_by_doc_id, make_edge_case_texts
from tests.support import get_executed_plan, collect_tuples

TOKENIZER_PATH = get_tokenizer_path(PIECE_BPE_FILE)


def test_token_counts_match_sentencepiece(spark):
    # All runs of spaces have the same rank, so merge order depends only on position.
    lengths = [*range(40), *range(MAX_VECTORIZED_LENGTH - 3, MAX_VECTORIZED_LENGTH + 3)]
    texts = make_edge_case_texts(3000) + [
        character * length for character in " -a" for length in lengths
    ]
    counts_df = count_tokens(documents(spark, texts), TOKENIZER_PATH)
    expected = SentencePieceProcessor(model_file=TOKENIZER_PATH).encode(
        [text or "" for text in texts]
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == [len(ids) for ids in expected]
    assert "Exchange" not in get_executed_plan(counts_df)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs_df = documents(spark, [None, None], [None, None]).withColumn(
        "n_tokens", lit("old")
    )
    assert (
        collect_tuples(count_tokens(docs_df, TOKENIZER_PATH)) == [(None, None, 0)] * 2
    )
    assert collect_tuples(count_tokens(docs_df.limit(0), TOKENIZER_PATH)) == []
