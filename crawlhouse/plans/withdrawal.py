"""Videos that are no longer public are withdrawn from staging and from the star schema."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.operators.snapshots import FINGERPRINT, parse_items
from crawlhouse.plans import warehouse
from crawlhouse.sources import tables

ORDER = ("fetched_at", "stage_id")


def _rows_of_videos(staging: DataFrame) -> DataFrame:
    """Each staged row with the video it is about and whether it is a snapshot or a scraper's error about it."""
    items = parse_items(staging, ["videoID", "authorID", "error", "errorVideoID", "privateAccount"], ["stage_id", "fetched_at", "file_path"])
    failed = F.col("is_object") & F.col("error").isNotNull()
    return items.withColumn("snapshot", ~failed).withColumn("videoID", F.when(failed, F.col("errorVideoID")).otherwise(F.col("videoID")))


def nonpublic_videos(staging: DataFrame) -> DataFrame:
    """Crawled videos to withdraw: (``videoID``, ``authorID``, ``reason``, ``last_seen``, ``rows_removed``).

    ``unavailable``: the latest row about the video is an error. ``private``: otherwise, its creator's own latest snapshot
    has a private account. Copies of a row act as the first one but all count as removed. Latest is by (fetched_at, stage_id)."""
    about = _rows_of_videos(staging).where(F.col("videoID").isNotNull())
    kept = ["videoID", "authorID", "privateAccount", "snapshot", "fetched_at", "stage_id"]
    first = about.groupBy("file_path", *FINGERPRINT).agg(
        F.min_by(F.struct(*kept), "stage_id").alias("row"), F.count(F.lit(1)).alias("copies")).select("row.*", "copies")
    order = F.struct(*ORDER)
    seen = F.when(F.col("snapshot"), order)
    videos = first.groupBy("videoID").agg(
        F.max_by("authorID", seen).alias("authorID"), F.max(seen).alias("seen"),
        F.max_by("snapshot", order).alias("public"), F.sum("copies").alias("rows_removed")).where("seen IS NOT NULL")
    private = first.where("snapshot AND authorID IS NOT NULL").groupBy("authorID").agg(
        F.max_by("privateAccount", order).alias("private")).where("private")
    reason = F.when(~F.col("public"), F.lit("unavailable")).when(F.col("private"), F.lit("private"))
    return videos.join(private, "authorID", "left").select(
        "videoID", "authorID", reason.alias("reason"), F.col("seen.fetched_at").alias("last_seen"), "rows_removed").where("reason IS NOT NULL")


def without_videos(staging: DataFrame, videos: DataFrame) -> DataFrame:
    """Staging without any row about ``videos``; all other rows are unchanged, those about no video included."""
    # Payloads are read for narrow rows; only ids of the rows to drop meet the table.
    dropped = _rows_of_videos(staging).select("stage_id", "videoID").join(videos.select("videoID"), "videoID", "left_semi")
    return staging.join(dropped.select("stage_id"), "stage_id", "left_anti").select(*staging.columns)


def withdraw(staging: DataFrame, categories: DataFrame, out_dir: str) -> DataFrame:
    """Write to ``out_dir`` the report (``withdrawn``), ``crawl_staging`` without the withdrawn videos and, built from
    it, the star schema (``star``). Returns the report."""
    report = tables.materialize(nonpublic_videos(staging), f"{out_dir}/withdrawn")
    left = tables.materialize(without_videos(staging, report), f"{out_dir}/crawl_staging")
    warehouse.load_star(left, categories, f"{out_dir}/star")
    return report


def withdraw_nonpublic_videos_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return withdraw(tables.scan(spark, root, tables.CRAWL_STAGING), tables.scan(spark, root, tables.AUTHOR_CATEGORIES),
                    out_dir or session.fresh_dir(spark, "withdrawal"))
