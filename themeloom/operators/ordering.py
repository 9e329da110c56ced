"""Ranks, running totals and exact quantiles that avoid processing a whole group in one task.

A window partitioned by group sorts each group in a single task. These operators use range
partitioning instead, which can split any group, and propagate only one subtotal per partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from themeloom.operators.sharing import collect_bounded
from themeloom.operators.side_table import SideTable
from themeloom.runtime import materialize

# monotonically_increasing_id() stores the row offset in these low bits and the partition ID above.
ROW_OFFSET_BITS = 33


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, ranked from 1.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task reduces its part
    of a group to ``top_n`` rows before the shuffle.
    """
    if top_n < 1:
        raise ValueError(f"a top list has at least one row, not {top_n}")
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= top_n)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive row numbers. The sort order must have no ties."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_expr = f"cast(shiftright({output_col}, {ROW_OFFSET_BITS}) AS int)"
    row_counts = dict(
        collect_bounded(
            sorted_df.groupBy(expr(partition_expr)).count(), "sorted partitions"
        )
    )
    sizes = [
        row_counts.get(partition_id, 0)
        for partition_id in range(max(row_counts, default=0))
    ]
    offsets = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=start))
    row_number_expr = (
        f"array({offsets})[{partition_expr}] + {output_col} % {2**ROW_OFFSET_BITS}"
    )
    return sorted_df.withColumn(output_col, expr(row_number_expr))


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort and materialize a DataFrame, recording each row's partition ID in ``range_no``."""
    return materialize(
        df.orderBy(*order_by).withColumn("range_no", spark_partition_id())
    )


def _sum_preceding_rows(column: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))


def with_exclusive_running_total(
    df: DataFrame, group_col: str, order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each row's group.

    ``range_no`` must split each group into successive ranges, as ``range_partition_and_sort`` does.
    """
    across_ranges = Window.partitionBy(group_col).orderBy("range_no")
    within_range = Window.partitionBy(group_col, "range_no").orderBy(order_by)
    range_offsets = (
        df.groupBy(group_col, "range_no")
        .agg(F.sum(value_col).alias(output_col))
        .withColumn(output_col, _sum_preceding_rows(output_col, across_ranges))
    )
    joined = df.join(SideTable.of(range_offsets).joinable, [group_col, "range_no"])
    return joined.withColumn(
        output_col, col(output_col) + _sum_preceding_rows(value_col, within_range)
    )


def with_group_positions(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the ``group_size``."""
    numbered = number_rows(df, [group_col, *order_by], "position")
    group_stats = numbered.groupBy(group_col).agg(
        F.min("position").alias("_first"), count("*").alias("group_size")
    )
    return (
        numbered.join(SideTable.of(group_stats).joinable, group_col)
        .withColumn("position", col("position") - col("_first"))
        .drop("_first")
    )


def interpolated_quantile(value_col: str, quantile: float) -> Column:
    """Return the exact quantile as an aggregate over rows from ``with_group_positions``."""
    weight = 1 - F.abs(col("position") - quantile * (col("group_size") - 1))
    return F.sum(when(weight > 0, weight * col(value_col)))
