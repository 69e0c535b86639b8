"""Data-quality jobs: key and reference checks, column limits, payload shape and
typed reads of staged crawl items, and snapshot-to-snapshot comparisons."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.functions import json as J
from crawlhouse.operators import keys as K
from crawlhouse.operators.sequences import change_points, with_previous
from crawlhouse.operators.snapshots import COUNTERS, parse_items, snapshots
from crawlhouse.sources import tables

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
COLUMN_LIMITS = (("device_id_too_long", "device_id", 128), ("run_id_too_long", "run_id", 255),
                 ("file_path_too_long", "file_path", 1024))
INT_COUNTERS = (("digg_out_of_range", "diggCount"), ("share_out_of_range", "shareCount"),
                ("comment_out_of_range", "commentCount"), ("collect_out_of_range", "collectCount"))


def staging_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate or NULL primary keys across the staged and control tables."""
    keys = [(tables.CRAWL_STAGING, "stage_id"), (tables.FEED_STAGING, "feed_id"), (tables.RUN_LOG, "log_id"),
            (tables.SCRAPER_RUNS, "run_id"), (tables.SOURCE_REGISTRY, "id_config")]
    parts = [K.duplicate_keys(tables.scan(spark, root, t, k), [k], t) for t, k in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_orphan_check(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows naming unknown sources and labels of creators never crawled."""
    log = tables.scan(spark, root, tables.RUN_LOG)
    registry = tables.scan(spark, root, tables.SOURCE_REGISTRY)
    labels = tables.scan(spark, root, tables.AUTHOR_CATEGORIES)
    crawled = parse_items(tables.scan(spark, root, tables.CRAWL_STAGING), ["authorID"], []).where("is_object")
    a = K.orphans(log, registry, "id_config", "id_config", "run_log.id_config")
    b = K.orphans(labels, crawled, "author_id", "authorID", "author_categories.author_id")
    return a.unionByName(b).select("child", F.col("key_value").cast("bigint"), "row_count")


def column_violations(staging: DataFrame) -> DataFrame:
    """Every staged crawl row with its column-limit violations, in a fixed order
    (lengths in code points; absent or NULL values never violate)."""
    counters = ", ".join(f"{key} string" for _, key in INT_COUNTERS)
    p = staging.withColumn("_plain", F.from_json("raw_json", f"authorMeta struct<name: string>, {counters}"))
    # Marking a payload is slow, so only those are marked that don't keep all limits whatever the types of their values. Numbers
    # and lists as names are among them: a plain read alters their length.
    name = F.col("_plain.authorMeta.name")
    keeps = (F.length(name) <= 255) & ~name.rlike(r"^[-0-9\[{]")
    for _, key in INT_COUNTERS:
        keeps &= F.col(f"_plain.{key}").try_cast("double").between(INT_MIN, INT_MAX)
    p = p.withColumn("_marked", F.when(~F.coalesce(keeps, F.lit(False)), J.marked("raw_json"))).withColumn(
        "_v", J.read_object(F.col("_marked"), "authorMeta", *[key for _, key in INT_COUNTERS]))
    reasons = [F.when(F.length(c) > n, F.lit(code)) for code, c, n in COLUMN_LIMITS]
    reasons.append(F.when(F.col("raw_json").isNotNull() & ~J.is_json_text("raw_json"), F.lit("raw_json_invalid")))
    p = p.withColumn("_name", J.fields(F.col("_v.~authorMeta"), "name")["name"])
    reasons.append(F.when(F.length(J.text_of(F.col("_name"))) > 255, F.lit("author_name_too_long")))
    for code, key in INT_COUNTERS:
        x = F.col(f"_v.~{key}")
        number = F.when(J.is_number(x), F.substring(x, 2, 2**31 - 1).try_cast("double"))
        reasons.append(F.when((number < INT_MIN) | (number > INT_MAX), F.lit(code)))
    # Exploding a single list keeps a filter on the reasons from reading each payload again for every reason.
    found = F.explode(F.array(F.array_compact(F.array(*reasons))))
    return p.select(*staging.columns, found.alias("reasons"))


def staging_column_check(staging: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Rows with at least one violation; with ``out_dir`` the valid and rejected
    rows are written apart (``valid`` and ``rejected``)."""
    checked = column_violations(staging)
    bad = F.size("reasons") > 0
    if out_dir:
        tables.write(checked.where(~bad).drop("reasons"), f"{out_dir}/valid")
        tables.write(checked.where(bad), f"{out_dir}/rejected")
        checked = staging.sparkSession.read.parquet(f"{out_dir}/rejected")
        return checked.select("stage_id", "reasons")
    return checked.where(bad).select("stage_id", "reasons")


def payload_key_inventory(staging: DataFrame) -> DataFrame:
    """Top-level keys of object payloads: how often present, how often null, when
    first and last seen, and their share of object rows. The reader maps each
    object to key -> value text, where only a JSON null gives NULL."""
    p = staging.select("fetched_at", J.is_object_text("raw_json").alias("_obj"),
                       F.from_json("raw_json", "map<string,string>").alias("_m"))
    objects = p.where(F.col("_obj") & F.col("_m").isNotNull())
    kv = objects.select("fetched_at", F.explode("_m").alias("key_name", "_val"))
    agg = kv.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("rows_with_key"), F.count(F.when(F.col("_val").isNull(), 1)).alias("null_rows"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    total = objects.agg(F.count(F.lit(1)).alias("_total"))
    return agg.join(F.broadcast(total), how="cross").select(
        "key_name", "rows_with_key", "null_rows", "first_seen", "last_seen",
        (F.col("rows_with_key").cast("double") / F.col("_total").cast("double")).alias("share"))


def crawl_item_typed(staging: DataFrame) -> DataFrame:
    """Object payloads read into typed columns; ``error`` holds a scraper error."""
    items = parse_items(staging, ["videoID", "authorID", "createTime", "playCount", "diggCount", "duration",
                                  "hashtagNames", "error"], ["stage_id"])
    return items.where("is_object").select(
        "stage_id", F.col("videoID").alias("video_id"), F.col("authorID").alias("author_id"),
        F.col("createTime").alias("create_time"), F.col("playCount").alias("play_count"),
        F.col("diggCount").alias("digg_count"), "duration", F.col("hashtagNames").alias("hashtags"), "error")


def crawl_item_typed_split(staging: DataFrame, out_dir: str) -> DataFrame:
    """Write typed items, and quarantine rows that are not objects or are scraper
    error objects; returns the typed items."""
    typed = tables.materialize(crawl_item_typed(staging), f"{out_dir}/typed")
    good = typed.where(F.col("error").isNull()).select("stage_id")
    quarantine = staging.join(good, "stage_id", "left_anti")
    tables.write(quarantine, f"{out_dir}/quarantine")
    return typed


def post_time(staging: DataFrame) -> DataFrame:
    """Creation time of every staged post: epoch seconds, else ISO text."""
    items = parse_items(staging, ["createTime", "createTimeSource"], ["stage_id"])
    return items.select("stage_id", F.when(F.col("is_object"), F.col("createTime")).alias("create_time"),
                        F.when(F.col("is_object"), F.col("createTimeSource")).alias("source"))


def hashtag_list(staging: DataFrame) -> DataFrame:
    """Comma-joined hashtag names of every object payload."""
    from crawlhouse.functions.text import hashtag_list as joined
    items = parse_items(staging, ["hashtagNames"], ["stage_id"])
    return items.where("is_object").select("stage_id", joined(F.col("hashtagNames")).alias("hashtag_list"))


def counter_drop_report(snap: DataFrame) -> DataFrame:
    """Snapshots where a counter fell below the video's previous snapshot. The
    previous snapshot is found per (video, day), then across the video's days."""
    dated = snap.withColumn("date", F.to_date("fetched_at"))
    prev = with_previous(dated, ["videoID"], ["fetched_at", "stage_id"], list(COUNTERS), "date")
    prev = prev.where(F.col("prev_stage_id").isNotNull())
    dropped = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & F.col(f"prev_{c}").isNotNull() & (F.col(c) < F.col(f"prev_{c}")), F.lit(c))
        for c in COUNTERS]))
    out = prev.select("videoID", "stage_id", "fetched_at", "prev_stage_id", dropped.alias("dropped"))
    return out.where(F.size("dropped") > 0)


def author_name_history(snap: DataFrame) -> DataFrame:
    """Handle versions per creator with validity intervals. Change points are found
    per run, then per day, then per creator, so only a few rows per creator and day
    reach the last step."""
    named = snap.where(F.col("authorID").isNotNull()).select(
        "authorID", "fetched_at", "stage_id", "authorName", F.to_date("fetched_at").alias("date"))
    starts = change_points(named, ["authorID"], ["fetched_at", "stage_id"], ["authorName"], ["fetched_at", "date"])
    w = Window.partitionBy("authorID").orderBy("fetched_at", "stage_id")
    nxt = F.lead("fetched_at").over(w)
    return starts.select("authorID", F.row_number().over(w).cast("int").alias("version"),
                         F.col("authorName").alias("name"), F.col("fetched_at").alias("valid_from"),
                         nxt.alias("valid_to"), nxt.isNull().alias("is_current"))


# Jobs over the stored tables -------------------------------------------------

def _staging(spark, root):
    return tables.scan(spark, root, tables.CRAWL_STAGING)


def staging_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    return staging_key_check(spark, root)


def star_orphan_check_job(spark: SparkSession, root: str) -> DataFrame:
    return star_orphan_check(spark, root)


def staging_column_check_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return staging_column_check(_staging(spark, root), out_dir or session.fresh_dir(spark, "column_check"))


def payload_key_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return payload_key_inventory(_staging(spark, root))


def crawl_item_typed_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return crawl_item_typed_split(_staging(spark, root), out_dir or session.fresh_dir(spark, "crawl_items"))


def post_time_job(spark: SparkSession, root: str) -> DataFrame:
    return post_time(_staging(spark, root))


def hashtag_list_job(spark: SparkSession, root: str) -> DataFrame:
    return hashtag_list(_staging(spark, root))


def counter_drop_report_job(spark: SparkSession, root: str) -> DataFrame:
    return counter_drop_report(snapshots(_staging(spark, root), COUNTERS))


def author_name_history_job(spark: SparkSession, root: str) -> DataFrame:
    return author_name_history(snapshots(_staging(spark, root), ["authorID", "authorName"]))
