"""Row numbers, top-N, quantiles and shares computed without shuffling a large group into a single task."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    rank,
    struct,
    try_divide,
    xxhash64,
)

from passerby.operators.joins import join_lookup
from passerby.runtime import materialise

# monotonically_increasing_id() stores the row index in this many lower bits and the partition ID in the upper bits.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number as ``position`` and return the result with its row count.

    Rows are globally sorted and materialised in that order. Each row's position is its index within its
    partition plus the sizes of all preceding partitions. Only the partition sizes are collected to the driver.
    """
    sorted_df = materialise(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id_sql = f"CAST(shiftright(_place, {_ROW_BITS}) AS INT)"
    sizes = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = list(
        itertools.accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    position = expr(f"{offset_sql} + (_place & {(1 << _ROW_BITS) - 1}L) + 1")
    return sorted_df.withColumn("position", position).drop("_place"), offsets[-1]


def with_ntile(
    df: DataFrame, order_by: Sequence[Column | str], num_buckets: int, output_col: str
) -> DataFrame:
    """Assign ordered rows to buckets of near-equal size, with any remainder going to the earlier buckets."""
    ranked, row_count = with_row_number(df, order_by)
    bucket_size, remainder = divmod(row_count, num_buckets)
    upper_bounds = (
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_buckets)
    )
    bucket_sql = " + ".join(
        ["1", *(f"CAST(position > {bound} AS INT)" for bound in upper_bounds)]
    )
    return ranked.withColumn(output_col, expr(bucket_sql)).drop("position")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, including ties, with the rank as ``position``.

    Spark applies the rank limit within each task before the shuffle.
    """
    position = rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``extra_aggs`` and the interpolated quantiles of the non-null values for each group.

    ``percentile`` would buffer all of a group's values in one task. Instead, values are ranked across
    tasks and each quantile is interpolated between the two values nearest its position.
    """
    # Materialise first: a sum recomputed after executor loss may differ in its last bit and sort
    # into another partition. The hash tiebreaker lets equal values spread across partitions.
    ranked, _ = with_row_number(
        materialise(df), [*group_cols, asc_nulls_last(value_col), xxhash64(*df.columns)]
    )
    # A struct makes the join key null-safe and also works when there are no grouping columns.
    ranked = ranked.withColumn("_group", struct(lit(0), *group_cols))
    group_stats = ranked.groupBy("_group").agg(
        F.min("position").alias("_first"), count(value_col).alias("_values")
    )

    def quantile_sql(probability: float) -> str:
        index = f"{probability}D * (_values - 1)"
        lower, upper = (
            f"max({value_col}) FILTER (WHERE position - _first = {func}({index}))"
            for func in ("floor", "ceil")
        )
        return f"{lower} + max({index} - floor({index})) * ({upper} - {lower})"

    quantile_aggs = (
        expr(f"{quantile_sql(probability)} AS {name}")
        for name, probability in quantiles.items()
    )
    return (
        join_lookup(ranked, group_stats, ["_group"], "inner", ["position"])
        .groupBy(*group_cols)
        .agg(*extra_aggs, *quantile_aggs)
    )


def with_share(
    df: DataFrame, value_col: str, group_cols: Sequence[str], output_col: str = "share"
) -> DataFrame:
    """Add each row's share of its group's ``value_col`` total, or null if that total is null or 0.

    Use only on aggregated data with small groups, such as the 14 age and gender slices.
    """
    total = (
        F.sum(value_col).over(Window.partitionBy(*group_cols))
        if group_cols
        else df.agg(F.sum(value_col)).scalar()
    )
    return df.withColumn(output_col, try_divide(value_col, total))
