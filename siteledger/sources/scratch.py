"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import normpath
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from siteledger.sources.files import resolve_hadoop_path
from siteledger.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Scratch table directories created by this process. Only these are ever deleted.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder inside the one that ``spark.checkpoint.dir`` names.

    Where the setting is missing, a local session takes a temporary folder. A cluster has no such
    fallback, since its executors could not see each other's files.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if f"{normpath(urlparse(configured_dir).path)}/" not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="siteledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage. Jobs use one when no output directory is given."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute the DataFrame once into a scratch table that is deleted when the application exits.

    Downstream reads benefit from column pruning, and Spark plans joins using the actual size.
    """
    scratch_path = new_scratch_path(frame.sparkSession, "scratch")
    materialized_df = write_table(frame, scratch_path)
    file_system, hadoop_path = resolve_hadoop_path(frame.sparkSession, scratch_path)
    file_system.deleteOnExit(hadoop_path)
    _MATERIALIZED_PATHS[materialized_df] = scratch_path
    return materialized_df


def drop_materialized(materialized_df: DataFrame) -> None:
    """Delete a scratch table returned by ``materialize``. It must not be read afterwards."""
    file_system, hadoop_path = resolve_hadoop_path(
        materialized_df.sparkSession, _MATERIALIZED_PATHS.pop(materialized_df)
    )
    file_system.delete(hadoop_path, True)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitions and therefore its sort order."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def reused(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse by all queries that run inside the ``with`` block.

    Unlike a scratch table, it keeps its partitioning, so a join on its key avoids another shuffle.
    The data is stored on executor disks, like shuffle files, and lost partitions are recomputed.
    """
    try:
        yield frame.persist(StorageLevel.DISK_ONLY)
    finally:
        frame.unpersist()
