"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from siteledger.sources.scratch import materialize
from siteledger.sources.tables import observe_metrics

MAX_BROADCAST_BYTES = 32 << 20

# Keep batches small: a Python worker holds several copies of each and retains its peak memory.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at each reference, and per array element inside a lambda.
    """
    return F.transform(F.array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return [0, ..., ``count`` - 1]. Unlike ``sequence``, the array is empty if ``count`` <= 0."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting any with the same names."""
    struct_col = temp_column_name()
    with_struct = rows.withColumn(struct_col, record)
    fields = with_struct.schema[struct_col].dataType.fieldNames()
    return with_struct.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame to shared storage and count its rows in the same pass."""
    observed, metrics = observe_metrics(df, rows=F.count("*"))
    return materialize(observed), metrics.get["rows"]


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if the measured ``size`` in bytes is within ``MAX_BROADCAST_BYTES``.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if size <= MAX_BROADCAST_BYTES else df


def prepare_join_table(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Materialize a lookup table, estimate its size, and mark it for broadcast if it is small."""
    observed, metrics = observe_metrics(df, size=F.sum(F.lit(row_bytes)))
    return broadcast_if_small(materialize(observed), metrics.get["size"] or 0)


def join_on_expression(
    rows: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join an expression over ``rows`` to ``lookup_df``'s ``key`` column, dropping the join key."""
    key_col = temp_column_name()
    keyed = rows.withColumn(key_col, key)
    return keyed.join(lookup_df.withColumnRenamed("key", key_col), key_col, how).drop(
        key_col
    )


def left_join_lookup(rows: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join a lookup table that has one row per ``key``. Unmatched rows get nulls."""
    struct_col = temp_column_name()
    values = F.struct(*(column for column in lookup_df.columns if column != "key"))
    joined = join_on_expression(
        rows, key, lookup_df.select("key", values.alias(struct_col)), "left"
    )
    return with_struct_fields(joined, F.col(struct_col)).drop(struct_col)


def prepare_udf_text(docs: DataFrame) -> Column:
    """Return ``text_or_empty``, replacing invalid UTF-8 that Spark allows but Python cannot decode.

    Also sets a small Arrow batch size limit on the session, unless one is already configured.
    """
    conf = docs.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return F.make_valid_utf8(text_or_empty()).alias("text")


def apply_text_udf(
    docs: DataFrame, function: Callable[[str], Any], return_type: str
) -> Column:
    """Apply ``function`` to each row's full text as an Arrow UDF, treating null as empty."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py()) for text in texts], arrow_type)

    return text_udf(prepare_udf_text(docs))
