"""Engagement star schema built from staged crawl snapshots.

Entities (latest state, one row per key): ``stg_authors``, ``stg_videos``,
``stg_interactions``. Dimensions (type 1, overwritten in place): ``dim_authors``,
``dim_videos``, ``dim_date``. Fact: ``fact_videos``, one counter snapshot per
video and crawl run (a run is ``(device_id, fetched_at)``), partitioned by
``dateKey`` when written.
"""
from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.functions import text as T
from crawlhouse.functions import times
from crawlhouse.operators import keys as K
from crawlhouse.operators.snapshots import COUNTERS, latest, snapshots
from crawlhouse.sources import tables

VIDEO_FIELDS = ("authorID", "text", "duration", "createTime", "webVideoUrl", "hashtagNames")


def _staging(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan(spark, root, tables.CRAWL_STAGING)


def stg_authors(snap: DataFrame) -> DataFrame:
    """Latest name and avatar per author (snapshots need authorID, authorName, avatar)."""
    named = snap.where(F.col("authorID").isNotNull())
    return latest(named, ["authorID"], ["authorName", "avatar"]).select(
        "authorID", F.col("authorName").alias("Name"), "avatar")


def stg_videos(snap: DataFrame) -> DataFrame:
    """Latest author, caption, duration, post time and URL per video."""
    return latest(snap, ["videoID"], ["authorID", "text", "duration", "createTime", "webVideoUrl"]).select(
        "videoID", "authorID", F.col("text").alias("TextContent"), F.col("duration").alias("Duration"),
        F.col("createTime").alias("CreateTime"), F.col("webVideoUrl").alias("WebVideoUrl"))


def stg_interactions(snap: DataFrame) -> DataFrame:
    """Latest five counters per video; interactionID is the video's first stage_id."""
    agg = snap.groupBy("videoID").agg(
        F.min("stage_id").alias("interactionID"),
        *[F.max_by(c, F.struct("fetched_at", "stage_id")).alias(c) for c in COUNTERS])
    return agg.select("interactionID", "videoID", F.col("diggCount").alias("DiggCount"),
                      F.col("playCount").alias("PlayCount"), F.col("shareCount").alias("ShareCount"),
                      F.col("commentCount").alias("CommentCount"), F.col("collectCount").alias("CollectCount"))


def current_labels(categories: DataFrame) -> DataFrame:
    """Each author's current category: the label with the greatest assigned_at
    (ties: the greatest category text)."""
    return categories.groupBy("author_id").agg(
        F.max_by("category", F.struct("assigned_at", "category")).alias("category"))


def dim_authors(snap: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Author dimension; authorCategory from the label table when given."""
    authors = stg_authors(snap).select("authorID", F.col("Name").alias("authorName"), F.col("avatar").alias("avatarUrl"))
    if categories is None:
        return authors.withColumn("authorCategory", F.lit(None).cast("string"))
    labels = current_labels(categories).select(F.col("author_id").alias("authorID"),
                                               F.col("category").alias("authorCategory"))
    return authors.join(labels, "authorID", "left")


def dim_videos(snap: DataFrame) -> DataFrame:
    """Video dimension with the comma-joined hashtag list of the latest snapshot."""
    lv = latest(snap, ["videoID"], list(VIDEO_FIELDS))
    return lv.select("videoID", "authorID", F.col("text").alias("textContent"), "duration",
                     "createTime", "webVideoUrl", T.hashtag_list(F.col("hashtagNames")).alias("hashtagList"))


def dim_date(snap: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last crawl day, gaps included.
    Only the global minimum and maximum travel to the single final task."""
    bounds = snap.agg(F.min(F.to_date("fetched_at")).alias("lo"), F.max(F.to_date("fetched_at")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(times.date_key(F.col("date")).alias("dateKey"), times.weekday_name(F.col("date")).alias("day"), "date")


def fact_videos(snap: DataFrame, keep_device: bool = False) -> DataFrame:
    """One row per (video, run) taking the run's last snapshot of the video.
    ``keep_device`` also returns the run's device_id (the fact itself does not
    carry it)."""
    run_last = F.col("stage_id")
    agg = snap.groupBy("videoID", "device_id", "fetched_at").agg(
        F.max("stage_id").alias("interactionID"),
        *[F.max_by(c, run_last).alias(c) for c in ("authorID", *COUNTERS)])
    return agg.select("interactionID", "videoID", "authorID", times.date_key(F.col("fetched_at")).alias("dateKey"),
                      "diggCount", "shareCount", "playCount", "commentCount", "collectCount",
                      F.col("fetched_at").alias("createdAt"), *(["device_id"] if keep_device else []))


def fact_for_write(fact: DataFrame) -> DataFrame:
    """Range-partition the fact by (dateKey, videoID) before a write partitioned by
    dateKey: each task writes few date folders (no small-file explosion), a large
    day still spreads over several tasks, and files are sorted by videoID within a
    day, which keeps Parquet min/max statistics selective."""
    return fact.repartitionByRange("dateKey", "videoID")


SNAPSHOT_FIELDS = ("authorID", "authorName", "avatar", *VIDEO_FIELDS, *COUNTERS)


def star_tables(snap: DataFrame, categories: DataFrame, keep_device: bool = False) -> dict[str, tuple[DataFrame, list[str] | None]]:
    """The star's tables from written snapshots, each with the columns that partition it when written."""
    return {
        "dim_authors": (dim_authors(snap, categories), None),
        "dim_videos": (dim_videos(snap), None),
        "dim_date": (dim_date(snap), None),
        "fact_videos": (fact_for_write(fact_videos(snap, keep_device)), ["dateKey"]),
    }


def check_star(star: dict[str, DataFrame]) -> None:
    """Raise ``ValueError`` on a duplicate or NULL primary key or an orphan foreign key."""
    bad = star_problems(star).limit(20).collect()
    if bad:
        raise ValueError(f"star schema failed validation: {bad}")


def load_star(staging: DataFrame, categories: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Build and write the star schema under ``out_dir`` and validate it.

    The typed snapshot table is written once and every dimension and the fact are
    computed from it, so the JSON payload is parsed a single time. The fact is
    written partitioned by ``dateKey``. Raises ``ValueError`` on a duplicate or NULL
    primary key or an orphan foreign key."""
    spark = staging.sparkSession
    snap = tables.materialize(snapshots(staging, SNAPSHOT_FIELDS, ("stage_id", "device_id", "fetched_at", "file_path")),
                              f"{out_dir}/snapshots")
    built = star_tables(snap, categories)
    # The four tables depend only on the written snapshots: submit them as
    # concurrent Spark jobs so their stages share the executors.
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        futures = {name: pool.submit(tables.write, df, f"{out_dir}/{name}", "errorifexists", parts)
                   for name, (df, parts) in built.items()}
        for f in futures.values():
            f.result()
    out = {name: spark.read.parquet(f"{out_dir}/{name}") for name in built}
    check_star(out)
    return {k: spark.read.parquet(f"{out_dir}/{k}") for k in out}


def star_problems(star: dict[str, DataFrame]) -> DataFrame:
    """Duplicate or NULL primary keys and orphan foreign keys of the star."""
    fact, da, dv, dd = star["fact_videos"], star["dim_authors"], star["dim_videos"], star["dim_date"]
    checks = [
        K.duplicate_keys(fact, ["interactionID"], "fact_videos"),
        K.duplicate_keys(da, ["authorID"], "dim_authors"),
        K.duplicate_keys(dv, ["videoID"], "dim_videos"),
        K.duplicate_keys(dd, ["dateKey"], "dim_date"),
        K.orphans(fact, dv, "videoID", "videoID", "fact_videos.videoID"),
        K.orphans(fact, da, "authorID", "authorID", "fact_videos.authorID"),
        K.orphans(fact, dd, "dateKey", "dateKey", "fact_videos.dateKey"),
        K.orphans(dv, da, "authorID", "authorID", "dim_videos.authorID"),
    ]
    shaped = []
    for c in checks:
        if "table_name" in c.columns:
            shaped.append(c.select(F.col("table_name").alias("check"), "key_value", "problem", "row_count"))
        else:
            shaped.append(c.select(F.col("child").alias("check"), "key_value", F.lit("orphan").alias("problem"), "row_count"))
    out = shaped[0]
    for c in shaped[1:]:
        out = out.unionByName(c)
    return out


# Jobs over the stored tables -------------------------------------------------

def stg_authors_job(spark: SparkSession, root: str) -> DataFrame:
    return stg_authors(snapshots(_staging(spark, root), ["authorID", "authorName", "avatar"]))


def stg_videos_job(spark: SparkSession, root: str) -> DataFrame:
    return stg_videos(snapshots(_staging(spark, root), ["authorID", "text", "duration", "createTime", "webVideoUrl"]))


def stg_interactions_job(spark: SparkSession, root: str) -> DataFrame:
    return stg_interactions(snapshots(_staging(spark, root), COUNTERS))


def dim_authors_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_authors(snapshots(_staging(spark, root), ["authorID", "authorName", "avatar"]),
                       tables.scan(spark, root, tables.AUTHOR_CATEGORIES))


def dim_videos_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_videos(snapshots(_staging(spark, root), VIDEO_FIELDS))


def dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    from crawlhouse.operators.snapshots import parse_items
    items = parse_items(_staging(spark, root), ["videoID"], ["fetched_at"]).where(F.col("videoID").isNotNull())
    return dim_date(items)


def fact_videos_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the fact and write it partitioned by dateKey; returns the written table."""
    out_dir = out_dir or session.fresh_dir(spark, "fact_videos")
    fact = fact_videos(snapshots(_staging(spark, root), ("authorID", *COUNTERS), ("stage_id", "device_id", "fetched_at", "file_path")))
    return tables.materialize(fact_for_write(fact), out_dir, ["dateKey"]).select(
        "interactionID", "videoID", "authorID", "dateKey", "diggCount", "shareCount", "playCount",
        "commentCount", "collectCount", "createdAt")


def warehouse_load_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build, write and validate the whole star; returns the fact."""
    out_dir = out_dir or session.fresh_dir(spark, "warehouse")
    star = load_star(_staging(spark, root), tables.scan(spark, root, tables.AUTHOR_CATEGORIES), out_dir)
    return star["fact_videos"].select(
        "interactionID", "videoID", "authorID", "dateKey", "diggCount", "shareCount", "playCount",
        "commentCount", "collectCount", "createdAt")
