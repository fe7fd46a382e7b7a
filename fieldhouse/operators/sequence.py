"""Skew-resistant row numbers, ranks, running totals and top-N.

A plain window sends each group to a single task. These operators range-partition by the sort order
instead, so a large group spans many tasks and each partition is offset by the totals of the
preceding ones. Range boundaries are sampled, so the partitions are materialized before use.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc_nulls_last, struct

from fieldhouse.functions.sql import array_of, row_of
from fieldhouse.operators.joins import lookup
from fieldhouse.session import materialize

Keys = Sequence[Column | str]

# Up to this threshold, Spark applies the per-group limit map-side, before the shuffle.
_MAP_SIDE_LIMIT = 1000
# monotonically_increasing_id stores the position within the partition in its low 33 bits.
_POSITION_BITS = 33


def with_global_row_number(df: DataFrame, order_by: Keys, name: str) -> DataFrame:
    """Add a 1-based global row number as column `name`. `order_by` must define a total order."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr("*", "monotonically_increasing_id() AS _position")
    )
    partition_id = f"int(shiftright(_position, {_POSITION_BITS}))"
    sizes = dict(partitioned_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offset = f"{array_of(f'{offset}L' for offset in offsets)}[{partition_id}]"
    row_number = f"{partition_offset} + (_position & {(1 << _POSITION_BITS) - 1})"
    return partitioned_df.withColumn(name, F.expr(row_number)).drop("_position")


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Keys, totals: Mapping[str, str]
) -> DataFrame:
    """Add a per-group running sum for each expression in `totals`. Values must be non-null."""
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    ).withColumn("_stretch", F.expr(row_of([*group_by, "_range"])))

    offset_window = Window.partitionBy(*group_by).orderBy("_range")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        partitioned_df.groupBy(*group_by, "_range")
        .agg(*(F.expr(f"sum({expr})").alias(name) for name, expr in totals.items()))
        .select(
            F.expr(row_of([*group_by, "_range"])).alias("_stretch"),
            count("*").over(offset_window).alias("_earlier_ranges"),
            struct(
                *(F.sum(name).over(offset_window).alias(name) for name in totals)
            ).alias("_carried"),
        )
        .filter("_earlier_ranges > 0")
    )

    # Only a partition's first group can start earlier, so at most one row per partition is broadcast.
    running_window = Window.partitionBy("_range", *group_by).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        name: F.expr(f"sum({expr})").over(running_window)
        + F.expr(f"coalesce(_carried.{name}, 0)")
        for name, expr in totals.items()
    }
    return (
        partitioned_df.join(broadcast(offsets_df), "_stretch", "left")
        .withColumns(running_sums)
        .drop("_stretch", "_range", "_earlier_ranges", "_carried")
    )


def with_group_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Keys, name: str
) -> DataFrame:
    """Add a 1-based row number within each group as column `name`."""
    return with_running_totals(df, group_by, order_by, {name: "1"})


def with_group_rank(
    df: DataFrame, group_by: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Add the per-group rank by `value_column` (descending, nulls last) as column `name`.

    Ties share a rank and leave gaps: 1, 2, 2, 4. Only distinct values are sorted, so tied rows add
    no sorting cost. `df` is read twice.
    """
    counts_df = df.groupBy(*group_by, value_column).agg(count("*").alias("_tied"))
    join_key = f"{row_of([*group_by, value_column])} AS _tie"
    ranks_df = with_running_totals(
        counts_df, group_by, [desc_nulls_last(value_column)], {"_through": "_tied"}
    )
    ranks_df = ranks_df.selectExpr(join_key, f"_through - _tied + 1 AS {name}")
    return lookup(df.selectExpr("*", join_key), ranks_df, "_tie").drop("_tie")


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Keys,
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in the int column `name`."""
    if limit <= _MAP_SIDE_LIMIT:
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        numbered_df = df.withColumn(name, F.row_number().over(window))
    else:
        numbered_df = with_group_row_number(df, group_by, order_by, name)
    return numbered_df.filter(f"{name} <= {limit}").withColumn(
        name, col(name).cast("int")
    )


def top_n_rows(
    df: DataFrame, order_by: Keys, limit: int, name: str = "place"
) -> DataFrame:
    """Return the first `limit` rows overall, numbered from 1 in column `name`."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
