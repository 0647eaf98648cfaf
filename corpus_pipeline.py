"""From raw documents to token files: five steps, each written as Parquet and read again by the next.

``run(spark, data_dir)`` applies them to the table ``documents`` of a folder that also holds ``labels`` and
``benchmark``, and returns what the token files hold per document.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.llm import decontaminate, mixing, quality, simhash, token_files
from cabgrid.llm.batches import small_batches, small_table
from cabgrid.llm.files import new_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """``stage``, whose Python tasks get a few MB of texts at a time. It reads the texts before it returns."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        with small_batches(spark):
            return stage(spark, docs, data_dir)

    return run_stage


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for every row, since ids may be null or repeat, and the number's column name.

    The number is the row's place in its file, after the number of the file. Rows that don't come from files are written first.
    """
    spark = docs.sparkSession
    longest = "_" * max(map(len, docs.columns), default=0)
    number, file, first = (longest + name for name in ("row", "file", "first"))
    try:
        origin = docs.metadataColumn("_metadata")
        placed = docs.select("*", origin["file_path"].alias(file), origin["row_index"].alias(number))
        files = sorted(r[0] for r in placed.select(file).distinct().collect())
    except AnalysisException:
        folder = new_folder(spark, "rows")
        docs.write.parquet(folder)
        return _numbered(spark.read.parquet(folder))
    numbers = F.broadcast(small_table(spark, [(f, i << 40) for i, f in enumerate(files)], f"{file} string, {first} long"))
    return placed.join(numbers, file).withColumn(number, F.col(number) + F.col(first)).select(*docs.columns, number), number


def _without(rows: DataFrame, number: str, dropped: DataFrame) -> DataFrame:
    """``rows`` without the numbers in ``dropped``, which is written first so that Spark knows its size for the join."""
    folder = new_folder(rows.sparkSession, "dropped")
    dropped.toDF(number).distinct().write.parquet(folder)
    return rows.join(rows.sparkSession.read.parquet(folder), number, "left_anti").drop(number)


@_in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    rows, number = _numbered(docs)
    return _without(rows, number, quality.score_quality(rows, model, id_col=number).where("predicted = 0").select("doc_id"))


@_in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or without id if none has one."""
    rows, number = _numbered(docs)
    groups = simhash.near_duplicate_groups(rows, id_col=number).select(F.col("doc_id").alias(number), "component_id")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", number)
    kept = groups.join(rows.select(number, "doc_id"), number).groupBy("component_id").agg(F.min(place)[number].alias(number))
    return _without(rows, number, rows.select(number).join(kept, number, "left_anti"))


@_in_small_batches
def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    rows, number = _numbered(docs)
    found = decontaminate.find_benchmark_items(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col=number)
    return _without(rows, number, found.select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the source mix, a row per copy; ``n_chars`` follows texts that are taken in part."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@_in_small_batches
def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in binary shards; returns start, length and checksum of every document in them."""
    return token_files.tokenized(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark items", keep_unseen),
    ("source mix", mix),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
