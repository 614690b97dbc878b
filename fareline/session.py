"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every fareline job relies on.  Adaptive execution re-plans joins
# and coalesces or splits shuffle partitions at runtime (skewed zones,
# uneven months); timestamps are zone-free so the session zone never matters.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "fareline",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with fareline's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from the session.  Only a local-mode session without one gets a
    fresh private folder, so tests and single-machine runs work unchanged;
    a cluster session must name a shared folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for work tables"
        )
    local = tempfile.mkdtemp(prefix="fareline-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, *parts: str) -> str:
    """Join store path parts with '/', valid for any Hadoop file system."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def local_path(path: str) -> str:
    """Strip a file: scheme so Python can open a local path."""
    return path[5:] if path.startswith("file:") else path


__all__ = [
    "build_session",
    "checkpoint_dir",
    "work_path",
    "table_path",
    "local_path",
]
