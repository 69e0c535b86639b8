"""Ranks within groups that do not put a whole group into one task."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_desc(df: DataFrame, groups: Sequence[str], value: str, rank_col: str = "rank") -> DataFrame:
    """Add the dense rank of a numeric ``value`` (largest first) within ``groups``.

    The distinct values of a group are cut into slices by their order of magnitude, a
    twelfth of a doubling wide, so a slice follows from the value alone and a large
    group spreads over many tasks. Each slice is ranked by itself, and a table with one
    row per (group, slice) gives the number of values above it. NULL values get a NULL
    rank."""
    magnitude = F.floor(12 * F.log2(1 + F.abs(F.col(value).cast("double"))))
    sliced = df.where(F.col(value).isNotNull()).select(*groups, value).distinct().withColumn(
        "_slice", F.when(F.col(value) < 0, magnitude).otherwise(-magnitude))
    local = sliced.withColumn("_local", F.row_number().over(
        Window.partitionBy(*groups, "_slice").orderBy(F.col(value).desc())))
    sizes = local.groupBy(*groups, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranks = local.join(offsets, [*groups, "_slice"]).select(
        *groups, value, (F.col("_before") + F.col("_local")).cast("int").alias(rank_col))
    return df.join(ranks, [*groups, value], "left")
