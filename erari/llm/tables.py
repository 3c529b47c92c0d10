"""Schemas and reader for the corpus tables in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from erari.session import apply_required_settings

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which is expected to have at least the columns in ``SCHEMAS[name]``."""
    apply_required_settings(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")
