"""Growth of creators over calendar periods.

A creator's state at the end of a period is carried forward: followers from the latest
snapshot that has them, plays from each video's latest snapshot that has them, so a video
that a period's runs did not meet still counts with its last known plays."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlhouse.operators.snapshots import latest_order, snapshots
from crawlhouse.sources import tables


def creator_periods(snap: DataFrame, period: Column) -> DataFrame:
    """One row per creator and ``period`` (a date made from ``fetched_at``) with a snapshot:
    (authorID, period, videos, fans, fans_growth, plays, plays_growth).

    Growth is the change since the end of the period before; plays grow only by videos
    that had plays then. NULL where no value is known yet. The snapshots are first reduced per
    creator, video and period, so no task holds all of a creator's snapshots."""
    own = snap.where(F.col("authorID").isNotNull() & F.col("fetched_at").isNotNull()).withColumn("period", period)
    per_video = own.groupBy("authorID", "videoID", "period").agg(
        F.max_by("playCount", F.when(F.col("playCount").isNotNull(), latest_order())).alias("plays"),
        F.max(F.when(F.col("fans").isNotNull(), F.struct("fetched_at", "stage_id", "fans"))).alias("newest"))
    earlier = Window.partitionBy("authorID", "videoID").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    per_video = per_video.withColumn("before", F.last("plays", ignorenulls=True).over(earlier))
    per_period = per_video.groupBy("authorID", "period").agg(
        F.count(F.lit(1)).alias("videos"), F.max("newest")["fans"].alias("fans"),
        F.sum(F.col("plays") - F.coalesce("before", F.lit(0))).alias("added"),
        F.sum(F.col("plays") - F.col("before")).alias("changed"))
    so_far = Window.partitionBy("authorID").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    fans = F.last("fans", ignorenulls=True)
    return per_period.select(
        "authorID", "period", "videos", fans.over(so_far).alias("fans"),
        (fans.over(so_far) - fans.over(before)).alias("fans_growth"), F.sum("added").over(so_far).alias("plays"),
        F.when(F.sum("added").over(before).isNotNull(), F.coalesce("changed", F.lit(0))).alias("plays_growth"))


def creator_growth_monthly(snap: DataFrame) -> DataFrame:
    """Followers and plays of each creator at month end, and their growth."""
    return creator_periods(snap, F.trunc(F.to_date("fetched_at"), "month")).select(
        "authorID", F.col("period").alias("month"), "fans", "fans_growth", "plays", "plays_growth")


def creator_reach_weekly(snap: DataFrame) -> DataFrame:
    """Videos crawled, followers at week end and growth of plays, per creator and week from Monday."""
    return creator_periods(snap, F.trunc(F.to_date("fetched_at"), "week")).select(
        "authorID", F.col("period").alias("week_start"), "videos", "fans", "plays_growth")


def _snap(spark: SparkSession, root: str) -> DataFrame:
    return snapshots(tables.scan(spark, root, tables.CRAWL_STAGING), ["authorID", "fans", "playCount"])


def creator_growth_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return creator_growth_monthly(_snap(spark, root))


def creator_reach_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    return creator_reach_weekly(_snap(spark, root))
