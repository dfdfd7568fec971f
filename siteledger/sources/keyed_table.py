"""A Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.sources.files import read_json, read_status, write_json, write_status
from siteledger.sources.schemas import Schema
from siteledger.sources.tables import (
    literal_rows,
    literal_table,
    observe_metrics,
    read_table,
)

_METADATA_COLUMNS = {"_removed": "boolean", "_serial": "bigint"}


class _Layer(NamedTuple):
    folder: int
    rows: int
    # Whether the layer's files hold non-overlapping key ranges.
    clustered: bool


class _Version(NamedTuple):
    # Oldest first. A row supersedes rows with the same key in earlier layers.
    layers: list[_Layer]
    serial: int
    batch_id: int
    source: str | None


class KeyedTable:
    """A merge-on-read table whose upserts and lookups scale with the data touched, not table size.

    Rows are sorted by key, and a lookup reads only the files that may contain its keys. Each upsert
    is written as a patch layer that is applied at read time. Once there are more than
    ``max_patches``, the patches are compacted together with any earlier layers that are not much
    larger, so a row is rewritten only a logarithmic number of times.

    A write is committed only when the status file references it, so an interrupted job leaves the
    table unchanged. Concurrent writers are not supported, and keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        max_patches: int = 8,
        rows_per_file: int = 1_000_000,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.max_patches = max_patches
        self.rows_per_file = rows_per_file
        self._version = _Version([], serial=0, batch_id=-1, source=None)
        if status := read_status(spark, f"{path}/_version"):
            if "layers" not in status:
                raise ValueError(
                    f"{path} was written by version 0.1; start it in a new folder"
                )
            self._version = _Version(
                **status | {"layers": [_Layer(*x) for x in status["layers"]]}
            )

    def exists(self) -> bool:
        return bool(self._version.layers)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, as it may be after a restart."""
        return batch_id <= self._version.batch_id

    def reflects(self, source: str) -> bool:
        """Return whether ``source`` matches the input fingerprint recorded at the last sync."""
        return source == self._version.source

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the keys in ``keys_of``."""
        if not self.exists():
            return literal_table(self.spark, [], self.schema)
        base_layer, *newer_layers = self._version.layers
        df = self._scan([base_layer], keys_of)
        if newer_layers:
            patches_df = self._scan(newer_layers, keys_of)
            unchanged_df = df.join(patches_df, self.key, "left_anti")
            df = (
                self._newest(patches_df) if newer_layers[1:] else patches_df
            ).unionByName(unchanged_df)
        return df.filter("NOT _removed").select(*self.schema)

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, source: str | None = None
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._publish(
            [self._write_clustered(self._marked(rows, F.lit(False)))], batch_id, source
        )

    def upsert(
        self,
        rows: DataFrame,
        remove_if: Column | None = None,
        batch_id: int | None = None,
        source: str | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Delete keys where ``remove_if`` is true."""
        is_deleted = F.lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        patch_layer = self._write(self._marked(rows, is_deleted))
        self._publish([*self._version.layers, patch_layer], batch_id, source)
        if (
            sum(not layer.clustered for layer in self._version.layers)
            > self.max_patches
        ):
            self._merge_patches()

    def _merge_patches(self) -> None:
        retained_layers = [layer for layer in self._version.layers if layer.clustered]
        layers_to_compact = self._version.layers[len(retained_layers) :]
        while retained_layers and retained_layers[-1].rows <= 2 * sum(
            layer.rows for layer in layers_to_compact
        ):
            layers_to_compact.append(retained_layers.pop())
        df = self._newest(self._scan(layers_to_compact))
        self._publish(
            [
                *retained_layers,
                self._write_clustered(
                    df if retained_layers else df.filter("NOT _removed")
                ),
            ]
        )

    def _marked(self, df: DataFrame, is_deleted: Column) -> DataFrame:
        sequence_number = F.lit(self._version.serial).cast("bigint")
        return df.select(
            *self.schema, is_deleted.alias("_removed"), sequence_number.alias("_serial")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct("*"), "_serial").alias("row")
        return df.groupBy(self.key).agg(latest_row).select("row.*")

    def _scan(
        self, layers: Sequence[_Layer], keys_of: DataFrame | None = None
    ) -> DataFrame:
        paths = []
        for layer in layers:
            can_prune = layer.clustered and keys_of is not None
            paths += (
                self._files_for(layer, keys_of)
                if can_prune
                else [self._folder(layer.folder)]
            )
        df = read_table(self.spark, paths, {**self.schema, **_METADATA_COLUMNS})
        return df if keys_of is None else df.join(keys_of, self.key, "left_semi")

    def _files_for(self, layer: _Layer, keys_of: DataFrame) -> list[str]:
        """Find the files that may contain the keys, by binary search over their minimum keys."""
        layer_dir = self._folder(layer.folder)
        min_key_by_file = read_json(self.spark, f"{layer_dir}/_first_keys.json")
        files = [f"{layer_dir}/{name}" for name in min_key_by_file]
        lower_bounds = literal_rows(
            min_key_by_file.values(), {name: self.schema[name] for name in self.key}
        )
        strides = [1 << bit for bit in range(len(files).bit_length(), -1, -1)]

        def advance_index(index: Column, stride: Column) -> Column:
            can_advance = F.get(lower_bounds, index + stride) <= F.struct(*self.key)
            return F.when(can_advance, index + stride).otherwise(index)

        file_indices_df = keys_of.select(
            F.aggregate(F.lit(strides), F.lit(-1), advance_index)
        ).distinct()
        return [files[index] for (index,) in file_indices_df.collect() if index >= 0]

    def _write(self, df: DataFrame) -> _Layer:
        used_ids = {layer.folder for layer in self._version.layers}
        layer_id = next(candidate for candidate in count() if candidate not in used_ids)
        df, observation = observe_metrics(df, rows=F.count("*"))
        writer = df.write.option("maxRecordsPerFile", self.rows_per_file)
        writer.parquet(self._folder(layer_id), mode="overwrite")
        return _Layer(layer_id, observation.get["rows"], clustered=False)

    def _write_clustered(self, df: DataFrame) -> _Layer:
        layer = self._write(df.orderBy(*self.key))
        min_key_rows = (
            self._scan([layer])
            .groupBy(F.col("_metadata.file_name"))
            .agg(F.min(F.struct(*self.key)).alias("first_key"))
            .collect()
        )
        min_key_by_file = dict(sorted(min_key_rows, key=lambda row: row.first_key))
        write_json(
            self.spark,
            f"{self._folder(layer.folder)}/_first_keys.json",
            min_key_by_file,
        )
        return layer._replace(clustered=True)

    def _folder(self, layer_id: int) -> str:
        return f"{self.path}/{layer_id}"

    def _publish(
        self,
        layers: list[_Layer],
        batch_id: int | None = None,
        source: str | None = None,
    ) -> None:
        previous_version = self._version
        batch_id = previous_version.batch_id if batch_id is None else batch_id
        version = _Version(
            layers,
            previous_version.serial + 1,
            batch_id,
            source or previous_version.source,
        )
        write_status(self.spark, f"{self.path}/_version", version._asdict())
        self._version = version
