"""Keys and constraints as jobs that return the offending rows, plus repeatable
surrogate ids."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Primary-key violations: one row per key value that is NULL or occurs more
    than once. Columns: table_name, key_value (text), problem, row_count."""
    key = F.col(keys[0]) if len(keys) == 1 else F.to_json(F.struct(*keys))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counted = df.select(key.cast("string").alias("key_value"), null_key.alias("is_null")).groupBy(
        "key_value", "is_null").agg(F.count(F.lit(1)).alias("row_count"))
    bad = counted.where(F.col("is_null") | (F.col("row_count") > 1))
    return bad.select(F.lit(table_name).alias("table_name"),
                      F.when(~F.col("is_null"), F.col("key_value")).alias("key_value"),
                      F.when(F.col("is_null"), F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
                      "row_count")


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, name: str) -> DataFrame:
    """Non-null child key values without a parent row: child, key_value, row_count.
    The child is reduced to distinct values (partial aggregation) before the
    anti-join, so a hot key costs one row."""
    counts = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("_k")).agg(
        F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing = counts.join(parents, "_k", "left_anti")
    return missing.select(F.lit(name).alias("child"), F.col("_k").cast("string").alias("key_value"), "row_count")


def group_offsets(groups: DataFrame, order: Sequence[Column | str], size: str, base: DataFrame,
                  bucket: Column | None = None) -> DataFrame:
    """Running offsets for groups of rows (e.g. one run file each).

    ``groups`` has one row per group with its row count ``size``; ``base`` is a
    one-row frame with column ``_base`` (the current maximum id). Adds ``_offset``:
    ``_base`` plus the sizes of all groups before this one in ``order``.

    With ``bucket`` (a coarse key that is monotone in ``order``, such as the day of
    the fetch time) the prefix sum is computed in two levels: running sums within
    each bucket in parallel, then offsets over the per-bucket totals, a table with
    one row per bucket. Without it, the running sum is one window over the group
    table."""
    if bucket is None:
        w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        running = groups.withColumn("_before", F.coalesce(F.sum(size).over(w), F.lit(0)))
    else:
        g = groups.withColumn("_bucket", bucket)
        inner = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        g = g.withColumn("_in_bucket", F.coalesce(F.sum(size).over(inner), F.lit(0)))
        totals = g.groupBy("_bucket").agg(F.sum(size).alias("_bucket_total"))
        outer = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.withColumn("_bucket_before", F.coalesce(F.sum("_bucket_total").over(outer), F.lit(0)))
        running = g.join(totals.select("_bucket", "_bucket_before"), "_bucket").withColumn(
            "_before", F.col("_bucket_before") + F.col("_in_bucket")).drop("_bucket", "_in_bucket", "_bucket_before")
    return running.join(F.broadcast(base), how="cross").withColumn(
        "_offset", (F.col("_base") + F.col("_before")).cast("bigint")).drop("_base", "_before")
