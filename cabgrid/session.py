"""Session construction and shared storage locations.

Jobs that persist data (lake folders, catalog tables, stream checkpoints) write below the folder
named by ``spark.checkpoint.dir``, which on a cluster must be storage every executor can reach.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

DATABASE = "cabgrid"


def build_session(master: str | None = None, app_name: str = "cabgrid", **conf: str) -> SparkSession:
    """Session with the settings the jobs assume: UTC wall clock, AQE with skew-join splitting."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if (master or "").startswith("local"):
        # One machine: listing many partition folders with a distributed job only adds overhead.
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "100000"
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder for durable job state: the configured ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder when it was set with ``setCheckpointDir``.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # Single-machine session: every task runs in this process, so a private folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cabgrid-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder that every executor can reach"
    )


def session_root(spark: SparkSession) -> str:
    """Folder private to this Spark context (a fresh sub-folder of the checkpoint folder)."""
    shared_root(spark)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return shared_root(spark) + "/context-" + spark.sparkContext.applicationId


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:8]
    return f"{base}-{digest}"


# Bumped whenever the folder layout of the lake changes, so new code never reads old layouts.
LAKE_LAYOUT = "v4"


def lake_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Durable folder for one job's output over one input folder."""
    return "/".join([shared_root(spark), "cabgrid-lake", LAKE_LAYOUT, dataset_tag(data_dir), *parts])


def ensure_database(spark: SparkSession) -> str:
    """Create the catalog database whose managed tables live below this context's folder."""
    location = session_root(spark) + "/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION '{location}'")
    return DATABASE


def table_name(data_dir: str, name: str) -> str:
    """Catalog name of a table built from one input folder."""
    tag = dataset_tag(data_dir).replace("-", "_").replace(".", "_")
    return f"{DATABASE}.{name}_{tag}"
