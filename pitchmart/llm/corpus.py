"""Read corpus tables from the data directory and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from pitchmart.sources.landing import landed_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(landed_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `pages` table, with columns `page_id`, `url` and `html`."""
    return spark.read.parquet(landed_path(data_dir, "pages"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir` (default `$TOKENIZER_DIR`). Only the driver reads the file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
