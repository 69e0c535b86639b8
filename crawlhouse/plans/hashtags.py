"""Hashtags that videos carry together."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.functions import text as T
from crawlhouse.operators.snapshots import latest, snapshots
from crawlhouse.sources import tables

#: Parts over which the pairs of one hashtag are dealt when they meet its count.
PARTS = 16


def video_tags(snap: DataFrame) -> DataFrame:
    """``tags``: the sorted, lower-cased hashtags of each video's latest snapshot, one row per video."""
    tags = F.coalesce(T.lower_tags(F.col("hashtagNames")), F.array().cast("array<string>"))
    return latest(snap, ["videoID"], ["hashtagNames"]).select(F.array_sort(tags).alias("tags"))


def hashtag_pairs(videos: DataFrame) -> DataFrame:
    """Per pair of hashtags that some video carries: ``videos`` with both, and ``lift``, how much more often they
    meet than if tags were dealt by chance. ``videos`` has the sorted ``tags`` of every video and is read three times.

    Pairs are made within a video and counted before they are shuffled. A tag that half of all videos carry is part of
    very many pairs, so these meet its count in several tasks."""
    total = videos.agg(F.count(F.lit(1)).alias("total"))
    counts = videos.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    dealt = counts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    firsts = videos.select("tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = firsts.select("tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b")).groupBy(
        "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("videos"))
    for own, other in (("tag_a", "tag_b"), ("tag_b", "tag_a")):
        part = F.pmod(F.xxhash64(other), F.lit(PARTS)).cast("int")
        pairs = pairs.withColumn("part", part).join(
            dealt.select(F.col("tag").alias(own), F.col("n").alias(f"n_{own}"), "part"), [own, "part"]).drop("part")
    lift = F.col("videos").cast("double") * F.col("total") / (F.col("n_tag_a").cast("double") * F.col("n_tag_b"))
    return pairs.join(F.broadcast(total), how="cross").select("tag_a", "tag_b", "videos", lift.alias("lift"))


def hashtag_pairs_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pairs over all crawled videos; the videos' tags are written once, so payloads are read once."""
    snap = snapshots(tables.scan(spark, root, tables.CRAWL_STAGING), ["hashtagNames"])
    return hashtag_pairs(tables.materialize(video_tags(snap), out_dir or session.fresh_dir(spark, "video_tags")))
