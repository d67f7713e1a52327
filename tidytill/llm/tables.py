"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.operators.joins import lookup_join
from tidytill.sources.tables import read_parquet, table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text`` and any metadata columns."""
    return read_parquet(spark, table_path(data_dir, "documents"), ["doc_id", "text"])


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0, 1 or null). Not every ``doc_id`` has a row."""
    return read_parquet(
        spark, table_path(data_dir, "labels"), ["doc_id", "quality", "toxic"]
    )


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
    return read_parquet(
        spark, table_path(data_dir, "pages"), ["page_id", "url", "html"]
    )


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training data: ``item_id`` and ``text``."""
    return read_parquet(spark, table_path(data_dir, "benchmark"), ["item_id", "text"])


def filter_trusted_docs(docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``text`` for documents labelled ``quality = 1`` in ``data_dir``."""
    trusted_ids = (
        labels(docs.sparkSession, data_dir).filter("quality = 1").select("doc_id")
    )
    return lookup_join(
        docs.select("doc_id", "text"), trusted_ids, ["doc_id"], "text", "left_semi"
    )
