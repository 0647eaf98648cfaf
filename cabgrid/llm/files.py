"""Binary files that tasks write to, and read from, the storage every executor shares.

A task that fails or runs twice leaves a file nobody refers to: every attempt writes under a name of
its own, and only the names in the manifest table, which Spark commits once per task, count.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession

from cabgrid.session import shared_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """URI of a folder that no other run uses, below the shared checkpoint folder."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def locate(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI; ``file:/x`` is read like ``file:///x``."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing, with its folder."""
    fs, path = locate(uri)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    return fs.open_output_stream(path, compression=None)  # else names decide


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random reads."""
    fs, path = locate(uri)
    return fs.open_input_file(path)


def attempt_name(folder: str, suffix: str) -> str:
    """Name for the file of one attempt of one task."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"
