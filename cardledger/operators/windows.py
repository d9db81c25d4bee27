"""Window functions for groups that may be too large for one task.

A standard window sends each group to a single task. ``sliced_window`` range-partitions the rows
into slices of roughly equal size, evaluates the function within each slice, and adjusts the result
with a carry value from the group's other slices. Only the summary rows are combined across slices:
one per slice of a group, so at most one per shuffle partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardledger.operators.lineage import materialize


@dataclass(frozen=True)
class SlicedFunction:
    """A window function evaluated in three phases."""

    summary: Column
    """An aggregate over the rows of one slice."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry value from the summary and a window over the slices."""
    finish: Callable[[Column, WindowSpec], Column]
    """Computes a row's result from the carry value and a window over the rows of its slice."""


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding), F.lit(0))


def row_number() -> SlicedFunction:
    """Number the rows in each group, starting at 1. Ties get consecutive numbers."""
    return SlicedFunction(
        summary=F.count("*"),
        carry=_sum_preceding,
        finish=lambda carry, row_window: carry + F.row_number().over(row_window),
    )


def sum_before(value: Column) -> SlicedFunction:
    """Sum ``value`` over the group's preceding rows; the first row gets 0."""
    return SlicedFunction(
        summary=F.sum(value),
        carry=_sum_preceding,
        finish=lambda carry, row_window: carry + _sum_preceding(value, row_window),
    )


def group_sum(value: Column) -> SlicedFunction:
    """Sum ``value`` over the whole group."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedFunction(
        summary=F.sum(value),
        carry=lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(*frame)
        ),
        finish=lambda carry, _: carry,
    )


def next_value(value: Column) -> SlicedFunction:
    """Get the next row's ``value``, which must be non-null and sorted in ascending order."""
    return SlicedFunction(
        summary=F.min(value),
        carry=lambda summary, slice_window: F.lead(summary).over(slice_window),
        finish=lambda carry, row_window: F.coalesce(
            F.lead(value).over(row_window), carry
        ),
    )


def sliced_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    **functions: SlicedFunction,
) -> DataFrame:
    """Add one column per function, evaluated over each group's rows in ``order``.

    If ``group_cols`` is empty, all rows form one group.
    """
    # Breaking ties by input partition ID lets equal rows span slices. Materialize the slices
    # because range boundaries come from sampling, and both readers must see the same boundaries.
    sliced = materialize(
        df.withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(*group_cols, *order, "_slice")
        .withColumn("_slice", F.spark_partition_id())
    )
    # A struct join key makes the join null-safe on the group columns.
    join_key = F.struct("_slice", *group_cols).alias("_piece")
    slice_window = Window.partitionBy(*group_cols).orderBy("_slice")
    row_window = Window.partitionBy("_piece").orderBy(*order)
    summaries, carries, results = [], [], []
    for name, function in functions.items():
        temp_col = f"_{name}"
        summaries.append(function.summary.alias(temp_col))
        carries.append(function.carry(F.col(temp_col), slice_window).alias(temp_col))
        results.append(function.finish(F.col(temp_col), row_window).alias(name))
    carry_df = (
        sliced.groupBy(*group_cols, "_slice").agg(*summaries).select(join_key, *carries)
    )
    return (
        sliced.select("*", join_key)
        .join(carry_df, "_piece")
        .select(*df.columns, *results)
    )
