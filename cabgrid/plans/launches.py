"""Image lists from fetched launch documents, for the download step and its notification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.sources import launch_docs, tables


def launch_image_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image URL of every valid document, with the file name it is saved under."""
    return launch_docs.image_urls(tables.launch_docs(spark, data_dir))


def launch_image_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification line: valid and invalid documents, and distinct non-empty image file names."""
    docs = launch_docs.with_document(tables.launch_docs(spark, data_dir))
    doc_counts = docs.agg(
        F.count_distinct(F.when(F.col("doc").isNotNull(), F.col("fetch_id"))).alias("documents"),
        F.count_if(F.col("doc").isNull()).alias("bad_documents"),
    )
    images = launch_docs.image_urls(tables.launch_docs(spark, data_dir)).select(
        F.count_distinct(F.when(F.col("file_name") != "", F.col("file_name")))
    )
    return doc_counts.withColumn("images", images.scalar())


def launch_doc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents set aside: invalid JSON, or no results array."""
    return launch_docs.quarantine(tables.launch_docs(spark, data_dir))
