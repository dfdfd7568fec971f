"""Helpers for inspecting paths and managing small status files via the Hadoop FileSystem API."""

from __future__ import annotations

import json
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class PathFingerprint(NamedTuple):
    """File or directory metadata used for change detection."""

    files: int
    size: int
    modified: int


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def get_fingerprint(spark: SparkSession, path: str) -> PathFingerprint:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return PathFingerprint(summary.getFileCount(), summary.getLength(), modified_at)


def change_extensions(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the extension of a few newly written files so that other tools recognise them."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    for file_status in file_system.listStatus(hadoop_path):
        path = file_status.getPath().toString()
        _, target_path = resolve_hadoop_path(
            spark, path.removesuffix(old_suffix) + new_suffix
        )
        if path.endswith(old_suffix) and not file_system.rename(
            file_status.getPath(), target_path
        ):
            raise OSError(f"could not rename {path}")


def read_status(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the latest record written by ``write_status``, or None if there is none."""
    latest_copy = _read_latest_copy(spark, path)
    return latest_copy and latest_copy["record"]


def write_status(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Durably replace a small JSON record.

    Writes alternate between two files, and readers use the latest valid one. An interrupted write
    therefore leaves the previous record in effect, even on object stores without atomic rename.
    """
    latest_copy = _read_latest_copy(spark, path)
    sequence_number = latest_copy["serial"] + 1 if latest_copy else 0
    write_json(
        spark,
        f"{path}.{sequence_number % 2}.json",
        {"serial": sequence_number, "record": record},
    )


def write_json(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record, default=str).encode())
    finally:
        stream.close()


def _read_latest_copy(spark: SparkSession, path: str) -> dict[str, Any] | None:
    copies = [read_json(spark, f"{path}.{slot}.json") for slot in (0, 1)]
    return max(filter(None, copies), key=lambda copy: copy["serial"], default=None)


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON file, returning None if it is missing or truncated."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
