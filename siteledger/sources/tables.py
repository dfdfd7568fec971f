"""Helpers for reading and writing whole tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.columns import alias_columns
from siteledger.sources.files import get_fingerprint
from siteledger.sources.schemas import INPUT_SCHEMAS, Schema, to_ddl

# RFC 4180 CSV. The null marker never occurs in text, so only an empty field is null and "" stays
# an empty string. Spark's reader converts a CRLF inside a quoted field to LF.
READ_OPTIONS = {
    "csv": {"header": "true", "escape": '"', "multiLine": "true", "nullValue": "\0"}
}


def read_table(
    spark: SparkSession,
    path: str | list[str],
    schema: Schema,
    file_format: str = "parquet",
) -> DataFrame:
    options = READ_OPTIONS.get(file_format, {})
    return spark.read.load(path, format=file_format, schema=to_ddl(schema), **options)


class TableFolder:
    """Expose the tables in a directory as lazily loaded attributes, e.g. ``inputs.raw_orders``.

    Each table is a file or directory named ``<name>.<format>``. Assign a DataFrame to an attribute
    to override the stored table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, Schema],
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schemas = schemas
        self.file_format = file_format

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.file_format}"

    def state_of(self, name: str) -> str:
        """Return a fingerprint string that changes whenever the table's files change."""
        return json.dumps(
            [self.path(name), *get_fingerprint(self.spark, self.path(name))]
        )

    def open_now(self, names: Iterable[str]) -> TableFolder:
        """Eagerly list these tables' files. Files that arrive later are excluded from results."""
        for name in names:
            getattr(self, name)
        return self

    def __getattr__(self, name: str) -> DataFrame:
        if name not in vars(self).get("schemas", ()):
            raise AttributeError(f"no table named {name!r}")
        df = read_table(
            self.spark, self.path(name), self.schemas[name], self.file_format
        )
        setattr(self, name, df)
        return df


def read_inputs(
    spark: SparkSession, input_dir: str, file_format: str = "parquet"
) -> TableFolder:
    """Open a directory of raw fact and master data tables in Parquet, ORC, JSON or CSV format."""
    return TableFolder(spark, input_dir, INPUT_SCHEMAS, file_format)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def write_empty_output(spark: SparkSession, path: str) -> None:
    """Overwrite the output at ``path``, regardless of format, leaving no rows or data files."""
    # A partitioned write creates files only for partition values that occur, so none here.
    spark.range(0).withColumn("part", F.lit(0)).write.parquet(
        path, "overwrite", partitionBy="part"
    )


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Compute aggregate metrics during the DataFrame's next action, avoiding a second pass."""
    observation = Observation()
    return df.observe(observation, *alias_columns(metrics)), observation


def literal_rows(rows: Iterable[Sequence[Any]], schema: Schema) -> Column:
    """Convert a few parameter rows to a literal array of structs."""
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    return F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(schema)}>>")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Build a small parameter table. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(0, 1, 1, 1).select(F.inline(literal_rows(rows, schema)))
