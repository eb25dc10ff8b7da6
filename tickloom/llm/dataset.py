"""Readers for a dataset's corpus tables, and configuration for the predefined jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.urls.rules import UrlRule

# The data mix has 1.5 times the corpus word count and includes each document at most twice.
MIX_CONFIG = {"weights": (3, 1, 2), "volume": 1.5, "max_epochs": 2}
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def get_tokenizer_model_path(tokenizer_dir: str | None = None) -> Path:
    """Return the SentencePiece model path in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_MODEL_FILE
