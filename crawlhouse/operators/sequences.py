"""Ordered comparisons within a key (a video's or a creator's snapshots) that
never put all rows of one key into a single task.

A window over ``partitionBy(key)`` would send every snapshot of a hot creator to
one task. Instead the order is cut into nested buckets (a run, then a day) whose
size is bounded by the data's shape, the comparison is done inside each bucket,
and only one boundary row per bucket climbs to the coarser level.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def change_points(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  buckets: Sequence[str]) -> DataFrame:
    """Rows whose ``values`` differ from the previous row of the same key in
    ``order`` (NULL equals NULL), plus each key's first row.

    ``buckets`` are columns from finest to coarsest (e.g. ``fetched_at`` then
    ``date``) that are monotone in ``order``. Each level keeps only a bucket's
    first and last rows and its internal change points; dropping the rest keeps
    every change point, because all rows between two kept rows hold the value of
    the earlier one. The last level compares across a key's buckets."""
    cur = df
    levels = [[*keys, b] for b in buckets] + [list(keys)]
    for i, part in enumerate(levels):
        final = i == len(levels) - 1
        w = Window.partitionBy(*part).orderBy(*order)
        same = F.lit(True)
        for v in values:
            same = same & _same(F.lag(v).over(w), F.col(v))
        first = F.row_number().over(w) == 1
        if final:
            keep = first | ~same
        else:
            last = F.row_number().over(Window.partitionBy(*part).orderBy(*[F.col(o).desc() for o in order])) == 1
            keep = first | ~same | last
        cur = cur.withColumn("_keep", keep).where("_keep").drop("_keep")
    return cur


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  bucket: str) -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols`` and ``order``: the values of the
    previous row of the same key in ``order`` (NULL for a key's first row).

    Inside each ``(key, bucket)`` the previous row comes from a window; for the
    first row of a bucket it is the last row of the key's previous bucket, found
    over one summary row per bucket (a partial aggregation, then a window whose
    size is the key's number of buckets)."""
    carried = list(dict.fromkeys([*cols, *order]))
    w1 = Window.partitionBy(*keys, bucket).orderBy(*order)
    inner = df.select("*", *[F.lag(c).over(w1).alias(f"prev_{c}") for c in carried],
                      (F.row_number().over(w1) == 1).alias("_first"))
    o = F.struct(*order)
    summary = df.groupBy(*keys, bucket).agg(*[F.max_by(c, o).alias(f"_last_{c}") for c in carried])
    w2 = Window.partitionBy(*keys).orderBy(bucket)
    summary = summary.select(*keys, bucket, *[F.lag(f"_last_{c}").over(w2).alias(f"_pb_{c}") for c in carried])
    firsts = inner.where("_first").drop(*[f"prev_{c}" for c in carried]).join(summary, [*keys, bucket], "left")
    firsts = firsts.select(*df.columns, *[F.col(f"_pb_{c}").alias(f"prev_{c}") for c in carried])
    rest = inner.where(~F.col("_first")).select(*df.columns, *[f"prev_{c}" for c in carried])
    return firsts.unionByName(rest)
