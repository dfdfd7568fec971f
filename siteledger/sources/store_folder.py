"""Store layout: two copies of the tables and a status record that points to the active one."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from siteledger.sources.files import read_status, write_status
from siteledger.sources.schemas import STORE_SCHEMAS
from siteledger.sources.tables import TableFolder


class IncompleteStoreError(RuntimeError):
    """Raised when the store has no completed build."""


class DoubleBufferedStore:
    """A store that rebuilds into its inactive copy. Readers switch over once it is published."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._status = read_status(spark, f"{path}/_status")

    def exists(self) -> bool:
        """Return whether a build has ever been started at this path."""
        return self._status is not None

    def is_complete(self) -> bool:
        return self.exists() and self._status["complete"]

    def published(self) -> tuple[TableFolder, date]:
        """Return the published tables and their as-of date."""
        if not self.is_complete():
            raise IncompleteStoreError(f"no complete store in {self.path}")
        return self._tables(self._current_copy()), date.fromisoformat(
            self._status["as_of"]
        )

    def begin_rebuild(self) -> TableFolder:
        """Start a rebuild and return the inactive copy to write the new tables to."""
        if not self.exists():
            self._record({"complete": False})
        return self._tables(self._spare_copy())

    def publish(self, as_of: date) -> None:
        self._record(
            {"complete": True, "copy": self._spare_copy(), "as_of": as_of.isoformat()}
        )

    def _current_copy(self) -> str:
        # Stores written by version 0.1 keep their tables in the root directory.
        return self._status.get("copy", ".")

    def _spare_copy(self) -> str:
        return "b" if self._current_copy() == "a" else "a"

    def _tables(self, copy_name: str) -> TableFolder:
        return TableFolder(self.spark, f"{self.path}/{copy_name}", STORE_SCHEMAS)

    def _record(self, status: dict) -> None:
        write_status(self.spark, f"{self.path}/_status", status)
        self._status = status
