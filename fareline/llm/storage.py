"""Tables and plain files in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from typing import BinaryIO
from urllib.parse import unquote, urlparse

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from fareline.session import table_path, work_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, f"{name}.parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read back.

    Later stages read committed files instead of recomputing, a lost executor
    costs nothing, and the planner knows the table's size, so it broadcasts
    only what fits ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path) if parts.scheme else uri
    return fs.FileSystem.from_uri(uri)


def create_file(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """A new file of a unique name, so that a repeated task never meets the
    file of an earlier attempt; readers take names from a committed table."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = _store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, store.open_output_stream(path, compression=None)


def open_file(uri: str):
    """The file for reading, with ``seek`` and ``size``."""
    store, path = _store(uri)
    return store.open_input_file(path)
