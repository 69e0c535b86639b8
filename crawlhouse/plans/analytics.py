"""Engagement reports over crawl snapshots.

All of them start from de-duplicated snapshots (see ``operators.snapshots``) and
reduce with ``groupBy``; counters are cumulative, so each video contributes
through its latest snapshot (or its latest snapshot of a day), never by summing
history.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlhouse.functions import text as T
from crawlhouse.functions import times
from crawlhouse.operators.ranking import dense_rank_desc
from crawlhouse.operators.snapshots import COUNTERS, day_snapshots, latest, snapshots
from crawlhouse.sources import tables

TOTALS = (("plays", "playCount"), ("diggs", "diggCount"), ("shares", "shareCount"),
          ("comments", "commentCount"), ("collects", "collectCount"))


def _snap(spark: SparkSession, root: str, fields) -> DataFrame:
    return snapshots(tables.scan(spark, root, tables.CRAWL_STAGING), fields)


def _totals():
    return [F.sum(c).alias(name) for name, c in TOTALS]


def per_author_current(snap: DataFrame, video_cols: list[str], aggs) -> DataFrame:
    """Per author: ``aggs`` over its videos' latest snapshots, plus authorName from
    the author's own latest snapshot, in one pass over the snapshots.

    One aggregation with grouping sets ((videoID), (authorID)) yields both each
    video's latest values and each author's latest name; a second aggregation by
    authorID combines them. Both are hash-partitioned reductions with partial
    aggregation, so the snapshots are read once and hot keys stay cheap."""
    o = F.struct("fetched_at", "stage_id")
    cols = ["authorID", "authorName", *video_cols]
    g = snap.groupingSets([["videoID"], ["authorID"]], "videoID", "authorID").agg(
        F.grouping_id().alias("_g"), F.max(o).alias("_o"),
        *[F.max_by(c, o).alias(f"_l_{c}") for c in cols])
    # _g == 1: a video's latest snapshot (authorID rolled up); _g == 2: an author's latest snapshot.
    is_video = F.col("_g") == 1
    rows = g.select(
        F.when(is_video, F.col("_l_authorID")).otherwise(F.col("authorID")).alias("authorID"),
        is_video.alias("_video"),
        F.when(~is_video, F.col("_o")).alias("_name_order"),
        F.when(~is_video, F.col("_l_authorName")).alias("_name"),
        *[F.when(is_video, F.col(f"_l_{c}")).alias(c) for c in video_cols])
    rows = rows.where(F.col("authorID").isNotNull())
    out = rows.groupBy("authorID").agg(
        F.max_by("_name", "_name_order").alias("authorName"),
        F.count(F.when(F.col("_video"), 1)).alias("video_count"), *aggs)
    return out.where(F.col("video_count") > 0)


def engagement_by_author(snap: DataFrame) -> DataFrame:
    """Per author: videos and current totals from each video's latest snapshot."""
    out = per_author_current(snap, list(COUNTERS), _totals())
    return out.select("authorID", "authorName", "video_count", *[n for n, _ in TOTALS])


def engagement_by_date(snap: DataFrame) -> DataFrame:
    """Per crawl day: videos seen and totals of their last snapshot that day."""
    day = day_snapshots(snap, COUNTERS)
    agg = day.groupBy("dateKey", "date").agg(F.count(F.lit(1)).alias("video_count"), *_totals())
    return agg.select("dateKey", "date", times.weekday_name(F.col("date")).alias("day"), "video_count",
                      *[n for n, _ in TOTALS])


def videos_by_author(snap: DataFrame) -> DataFrame:
    """Per author: videos, total duration and first/last post time."""
    out = per_author_current(snap, ["duration", "createTime"], [
        F.sum("duration").alias("total_duration"), F.min("createTime").alias("first_post"),
        F.max("createTime").alias("last_post")])
    return out.select("authorID", "authorName", "video_count", "total_duration", "first_post", "last_post")


def author_engagement_rate(snap: DataFrame) -> DataFrame:
    """Interactions (diggs + comments + shares) per play over current counters."""
    per_video = latest(snap, ["videoID"], ["authorID", "playCount", "diggCount", "commentCount", "shareCount"])
    complete = per_video.where(F.col("authorID").isNotNull() & F.col("playCount").isNotNull()
                               & F.col("diggCount").isNotNull() & F.col("commentCount").isNotNull()
                               & F.col("shareCount").isNotNull())
    agg = complete.groupBy("authorID").agg(
        F.count(F.lit(1)).alias("video_count"), F.sum("playCount").alias("plays"),
        F.sum(F.col("diggCount") + F.col("commentCount") + F.col("shareCount")).alias("interactions"))
    rate = F.when(F.col("plays") != 0, F.col("interactions").cast("double") / F.col("plays").cast("double"))
    return agg.select("authorID", "video_count", "plays", "interactions", rate.alias("rate"))


def engagement_rollup(snap: DataFrame) -> DataFrame:
    """Plays by crawl day with month subtotals and a grand total (one Expand and
    one aggregation via ROLLUP)."""
    day = day_snapshots(snap, ["playCount"]).withColumn("month", F.date_format("date", "yyyy-MM"))
    agg = day.rollup("month", "dateKey").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("video_days"), F.sum("playCount").alias("plays"))
    level = F.when(F.col("_g") == 0, "day").when(F.col("_g") == 1, "month").otherwise("all")
    return agg.select(level.alias("level"), "month", "dateKey", "video_days", "plays")


def video_daily_growth(snap: DataFrame) -> DataFrame:
    """Per video and crawl day: plays at day end and change since the previous
    crawl day. The window runs over one row per (video, day)."""
    day = day_snapshots(snap, ["playCount"])
    w = Window.partitionBy("videoID").orderBy("dateKey")
    prev_key = F.lag("dateKey").over(w)
    prev_plays = F.lag("playCount").over(w)
    return day.select("videoID", "dateKey", "playCount", prev_key.alias("prev_dateKey"),
                      (F.col("playCount") - prev_plays).alias("plays_delta"))


def top_videos_daily(snap: DataFrame, k: int = 10) -> DataFrame:
    """The k most-played videos of each crawl day. The rank filter lets Spark
    keep only the top k per day in each map task before the shuffle."""
    day = day_snapshots(snap, ["authorID", "playCount"]).where(F.col("playCount").isNotNull())
    w = Window.partitionBy("dateKey").orderBy(F.col("playCount").desc(), F.col("videoID").asc())
    ranked = day.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("dateKey", F.col("rank").cast("int"), "videoID", "authorID", "playCount")


def author_daily_rank(snap: DataFrame) -> DataFrame:
    """Dense rank of authors within each crawl day by the plays of their videos'
    day snapshots. The rank is computed over range-partitioned distinct play
    totals, so one busy day is ranked by many tasks."""
    day = day_snapshots(snap, ["authorID", "playCount"]).where(F.col("authorID").isNotNull())
    per = day.groupBy("dateKey", "authorID").agg(F.sum("playCount").alias("plays")).where(F.col("plays").isNotNull())
    return dense_rank_desc(per, ["dateKey"], "plays").select("dateKey", "authorID", "plays", "rank")


def author_rolling_videos(snap: DataFrame, days: int = 7) -> DataFrame:
    """Per author and crawl day: distinct videos that day and in the trailing
    ``days`` calendar days. Each distinct (author, video, day) is fanned out to the
    ``days`` days it counts towards, so the distinct count is a plain grouped
    count: no per-author window, and the fan-out is a fixed factor."""
    seen = snap.where(F.col("authorID").isNotNull()).select(
        "authorID", "videoID", F.to_date("fetched_at").alias("date")).distinct()
    spread = seen.select("authorID", "videoID", "date",
                         F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_shift"))
    spread = spread.select("authorID", "videoID", F.date_add("date", F.col("_shift")).alias("day"),
                           (F.col("_shift") == 0).alias("_same"))
    per = spread.groupBy("authorID", "day", "videoID").agg(F.max("_same").alias("_same"))
    counts = per.groupBy("authorID", "day").agg(
        F.count(F.lit(1)).alias("videos_7d"), F.count(F.when(F.col("_same"), 1)).alias("videos_day"))
    counts = counts.where(F.col("videos_day") > 0)
    return counts.select("authorID", times.date_key(F.col("day")).alias("dateKey"), "videos_day", "videos_7d")


def hashtag_engagement(snap: DataFrame) -> DataFrame:
    """Per lower-cased hashtag: videos carrying it and their current plays."""
    per_video = latest(snap, ["videoID"], ["hashtagNames", "playCount"])
    tags = per_video.select(F.explode(T.lower_tags(F.col("hashtagNames"))).alias("hashtag"), "playCount")
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("video_count"), F.sum("playCount").alias("plays"))


def music_usage(snap: DataFrame) -> DataFrame:
    """Per sound track: videos, distinct creators and current plays."""
    per_video = latest(snap, ["videoID"], ["musicId", "authorID", "playCount"]).where(F.col("musicId").isNotNull())
    return per_video.groupBy("musicId").agg(
        F.count(F.lit(1)).alias("video_count"), F.countDistinct("authorID").alias("author_count"),
        F.sum("playCount").alias("plays"))


def location_engagement(snap: DataFrame) -> DataFrame:
    """Per tagged country: videos, current plays and mean plays."""
    per_video = latest(snap, ["videoID"], ["countryCode", "playCount"]).where(F.col("countryCode").isNotNull())
    return per_video.groupBy("countryCode").agg(
        F.count(F.lit(1)).alias("video_count"), F.sum("playCount").alias("plays"),
        F.avg("playCount").cast("double").alias("avg_plays"))


def sticker_usage(snap: DataFrame) -> DataFrame:
    """Per effect sticker: videos using it and their current plays."""
    per_video = latest(snap, ["videoID"], ["stickerIds", "playCount"])
    ids = F.array_distinct(F.filter("stickerIds", lambda x: x.isNotNull()))
    s = per_video.select(F.explode(ids).alias("sticker_id"), "playCount")
    return s.groupBy("sticker_id").agg(F.count(F.lit(1)).alias("video_count"), F.sum("playCount").alias("plays"))


def subtitle_language_coverage(snap: DataFrame) -> DataFrame:
    """Per subtitle language: videos offering it and their share of all videos."""
    per_video = latest(snap, ["videoID"], ["subtitleLanguages"])
    langs = F.array_distinct(F.filter("subtitleLanguages", lambda x: x.isNotNull()))
    per_lang = per_video.select(F.explode(langs).alias("language")).groupBy("language").agg(
        F.count(F.lit(1)).alias("video_count"))
    total = per_video.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    joined = per_lang.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.select("language", "video_count",
                         (F.col("video_count").cast("double") / F.col("_total").cast("double")).alias("share"))


def author_follower_history(snap: DataFrame) -> DataFrame:
    """Per author and crawl day: followers at day end and change since the
    author's previous crawl day. The window runs over one row per (author, day)."""
    dated = snap.where(F.col("authorID").isNotNull()).withColumn("dateKey", times.date_key(F.col("fetched_at")))
    per_day = latest(dated, ["authorID", "dateKey"], ["fans"])
    w = Window.partitionBy("authorID").orderBy("dateKey")
    return per_day.select("authorID", "dateKey", "fans", F.lag("dateKey").over(w).alias("prev_dateKey"),
                          (F.col("fans") - F.lag("fans").over(w)).alias("fans_delta"))


def video_first_seen(snap: DataFrame) -> DataFrame:
    """Per video: post time, first and last crawl, runs seen in and discovery lag."""
    agg = snap.groupBy("videoID").agg(
        F.max_by("createTime", F.struct("fetched_at", "stage_id")).alias("create_time"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.countDistinct("device_id", "fetched_at").alias("run_count"))
    lag = F.timestamp_diff("MICROSECOND", F.col("create_time"), F.col("first_seen")) / 3.6e9
    return agg.select("videoID", "create_time", "first_seen", "last_seen", "run_count", lag.alias("lag_hours"))


def posting_hour_profile(snap: DataFrame) -> DataFrame:
    """Crawled videos by weekday and hour of posting (UTC)."""
    per_video = latest(snap, ["videoID"], ["createTime"]).where(F.col("createTime").isNotNull())
    return per_video.groupBy(times.weekday_name(F.col("createTime")).alias("weekday"),
                             F.hour("createTime").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("video_count"))


def hashtag_text_mismatch(snap: DataFrame) -> DataFrame:
    """Videos whose caption carries tags missing from the scraped hashtag list."""
    per_video = latest(snap, ["videoID"], ["text", "hashtagNames"])
    listed = T.non_empty(F.col("hashtagNames"))
    missing = F.array_distinct(F.filter(T.caption_tags(F.col("text")),
                                        lambda t: ~F.coalesce(F.array_contains(listed, t), F.lit(False))))
    return per_video.select("videoID", missing.alias("missing")).where(F.size("missing") > 0)


# Jobs over the stored tables -------------------------------------------------

def engagement_by_author_job(spark: SparkSession, root: str) -> DataFrame:
    return engagement_by_author(_snap(spark, root, ["authorID", "authorName", *COUNTERS]))


def engagement_by_date_job(spark: SparkSession, root: str) -> DataFrame:
    return engagement_by_date(_snap(spark, root, COUNTERS))


def videos_by_author_job(spark: SparkSession, root: str) -> DataFrame:
    return videos_by_author(_snap(spark, root, ["authorID", "authorName", "duration", "createTime"]))


def author_engagement_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return author_engagement_rate(_snap(spark, root, ["authorID", *COUNTERS]))


def engagement_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return engagement_rollup(_snap(spark, root, ["playCount"]))


def video_daily_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return video_daily_growth(_snap(spark, root, ["playCount"]))


def top_videos_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return top_videos_daily(_snap(spark, root, ["authorID", "playCount"]))


def author_daily_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return author_daily_rank(_snap(spark, root, ["authorID", "playCount"]))


def author_rolling_videos_7d_job(spark: SparkSession, root: str) -> DataFrame:
    return author_rolling_videos(_snap(spark, root, ["authorID"]))


def hashtag_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    return hashtag_engagement(_snap(spark, root, ["hashtagNames", "playCount"]))


def music_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return music_usage(_snap(spark, root, ["musicId", "authorID", "playCount"]))


def location_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    return location_engagement(_snap(spark, root, ["countryCode", "playCount"]))


def sticker_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return sticker_usage(_snap(spark, root, ["stickerIds", "playCount"]))


def subtitle_language_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return subtitle_language_coverage(_snap(spark, root, ["subtitleLanguages"]))


def author_follower_history_job(spark: SparkSession, root: str) -> DataFrame:
    return author_follower_history(_snap(spark, root, ["authorID", "fans"]))


def video_first_seen_job(spark: SparkSession, root: str) -> DataFrame:
    return video_first_seen(_snap(spark, root, ["createTime"]))


def posting_hour_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return posting_hour_profile(_snap(spark, root, ["createTime"]))


def hashtag_text_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return hashtag_text_mismatch(_snap(spark, root, ["text", "hashtagNames"]))
