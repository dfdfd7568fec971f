"""Ordered window calculations over groups that are too large for one task.

Spark evaluates each window partition in a single task, or the whole table if the window is
unpartitioned. This module range-partitions rows into slices, so a large group spans many tasks.
Each slice is computed independently, then adjusted by one summary row carried over from the others.

Range boundaries are sampled and differ between runs. The sliced rows are therefore materialized to
shared storage once, so that summaries, rows and retried tasks all see the same slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siteledger.functions.columns import ColumnOrName, position_in_partition
from siteledger.sources.scratch import materialize

SLICE_COLUMN = "_slice"


class WindowMeasure(NamedTuple):
    """A window calculation split into three phases so that it can span slices."""

    # Sort key -> partial aggregate of a group's rows within one slice.
    summary: Callable[[Column], Column]
    # (Summary, window over the group's slices) -> value carried over from the other slices.
    carry: Callable[[Column, WindowSpec], Column]
    # (Carried value, window over the group's rows within the slice) -> final result.
    finish: Callable[[Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(column: ColumnOrName) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null column, including the current row."""
    return WindowMeasure(
        lambda _: F.sum(column),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda carry, window: F.zeroifnull(carry)
        + F.sum(column).over(_cumulative_frame(window)),
    )


def running_count() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_max(column: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum non-null value up to and including the current row."""
    return WindowMeasure(
        lambda _: F.max(column),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        lambda carry, window: F.greatest(
            carry, F.max(column).over(_cumulative_frame(window))
        ),
    )


def group_sum(column: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    return WindowMeasure(
        lambda _: F.sum(column),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda carry, _: carry,
    )


def lag_value(column: str) -> WindowMeasure:
    """Return a measure for the previous row's value, or null for a group's first row."""
    return _offset_measure(column, F.max_by, F.lag)


def lead_value(column: str) -> WindowMeasure:
    """Return a measure for the next row's value, or null for a group's last row."""
    return _offset_measure(column, F.min_by, F.lead)


def _offset_measure(
    column: str, boundary_fn: Callable[..., Column], offset_fn: Callable[..., Column]
) -> WindowMeasure:
    # The struct distinguishes an adjacent row with a null value from one in another slice.
    wrapped = F.struct(column)
    return WindowMeasure(
        lambda sort_key: boundary_fn(wrapped, sort_key),
        lambda summary, window: offset_fn(summary).over(window),
        lambda carry, window: F.coalesce(offset_fn(wrapped).over(window), carry)[
            column
        ],
    )


def add_window_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioned by ``group_cols`` and ordered by ``order_cols``.

    The sort is ascending. Group columns must not be null, and ``order_cols`` must uniquely identify
    a row within its group.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    sliced = materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))

    sort_key = F.struct(*order_cols)
    slice_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    row_window = Window.partitionBy(SLICE_COLUMN, *group_cols).orderBy(*order_cols)
    carry_df = (
        sliced.groupBy(SLICE_COLUMN, *group_cols)
        .agg(*(m.summary(sort_key).alias(name) for name, m in measures.items()))
        .withColumns(
            {name: m.carry(F.col(name), slice_window) for name, m in measures.items()}
        )
    )
    result_cols = [
        m.finish(F.col(name), row_window).alias(name) for name, m in measures.items()
    ]
    return sliced.join(carry_df, [SLICE_COLUMN, *group_cols]).select(
        *df.columns, *result_cols
    )


def add_row_numbers(df: DataFrame, order_cols: Sequence[str], name: str) -> DataFrame:
    """Add consecutive 1-based row numbers in one shuffle. ``order_cols`` must form a unique key."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    position = position_in_partition() + 1
    sliced = materialize(
        sorted_df.withColumns({SLICE_COLUMN: F.spark_partition_id(), name: position})
    )

    # This unpartitioned window sees one row per shuffle partition, regardless of data size.
    row_offset = F.sum("count").over(_preceding_frame(Window.orderBy(SLICE_COLUMN)))
    offsets = (
        sliced.groupBy(SLICE_COLUMN)
        .count()
        .select(SLICE_COLUMN, row_offset.alias("_offset"))
    )
    return sliced.join(F.broadcast(offsets), SLICE_COLUMN).select(
        *df.columns, (F.zeroifnull("_offset") + F.col(name)).alias(name)
    )
