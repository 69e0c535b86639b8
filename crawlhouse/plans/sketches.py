"""Approximate reports with stated error bounds, built on Spark's mergeable
sketches: each task builds a small sketch, sketches merge in the shuffle, and
memory per group stays fixed however many rows the group has."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlhouse.functions import text as T
from crawlhouse.functions import times
from crawlhouse.operators.snapshots import day_snapshots, parse_items, snapshots
from crawlhouse.sources import tables

DISTINCT_RSD = 0.01          # HyperLogLog++ relative standard deviation (5% is five deviations)
QUANTILE_ACCURACY = 10_000   # rank error at most n / 10,000
TOP_K = 20
TOP_K_TRACKED = 100_000      # frequent-items map size; error at most ~3.5 / map size of all tag occurrences


def approx_daily_distinct(staging: DataFrame) -> DataFrame:
    """Per crawl day: approximate distinct videos and creators. Distinct counts do
    not change when a file is staged twice, so no de-duplication shuffle is
    needed."""
    items = parse_items(staging, ["videoID", "authorID"], ["fetched_at"]).where(F.col("videoID").isNotNull())
    return items.groupBy(times.date_key(F.col("fetched_at")).alias("dateKey")).agg(
        F.approx_count_distinct("videoID", DISTINCT_RSD).alias("videos"),
        F.approx_count_distinct("authorID", DISTINCT_RSD).alias("authors"))


def approx_play_quantiles(snap: DataFrame) -> DataFrame:
    """Per crawl day: exact n and approximate 50th, 90th and 99th percentiles of
    plays over the videos' day snapshots."""
    day = day_snapshots(snap, ["playCount"]).where(F.col("playCount").isNotNull())
    q = day.groupBy("dateKey").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("playCount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return q.select("dateKey", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def hashtag_heavy_hitters(snap: DataFrame, k: int = TOP_K) -> DataFrame:
    """The most frequent lower-cased hashtags over all snapshots (each snapshot
    counts a tag once), with counts from a frequent-items sketch of fixed size."""
    tags = snap.select(F.explode(T.lower_tags(F.col("hashtagNames"))).alias("tag"))
    top = tags.agg(F.expr(f"approx_top_k(tag, {int(k)}, {int(TOP_K_TRACKED)})").alias("_top"))
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("hashtag"), F.col("_t.count").cast("bigint").alias("est_count"))


def approx_daily_distinct_videos_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_distinct(tables.scan(spark, root, tables.CRAWL_STAGING))


def approx_play_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_play_quantiles(snapshots(tables.scan(spark, root, tables.CRAWL_STAGING), ["playCount"]))


def hashtag_heavy_hitters_job(spark: SparkSession, root: str) -> DataFrame:
    return hashtag_heavy_hitters(snapshots(tables.scan(spark, root, tables.CRAWL_STAGING), ["hashtagNames"]))
