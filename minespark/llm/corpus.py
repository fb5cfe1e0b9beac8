"""Corpus table schemas and tokenizer vocabulary paths."""

import os

from pyspark.sql import DataFrame, SparkSession

from minespark.sources.tables import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the ``TABLES`` using its stored schema, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file on the driver. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
