"""Source registry, audit log and reconciliation jobs."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.functions import text as T
from crawlhouse.functions import times
from crawlhouse.operators.snapshots import parse_items
from crawlhouse.sources import tables

DEFAULT_WANTED = [("shortvid", "https://www.shortvid.example"), ("Clipnest", "https://clipnest.example"),
                  ("clipnest", "https://CLIPNEST.example")]
DEFAULT_NOW = dt.datetime(2026, 1, 1)


def _keyed(df: DataFrame, name: str = "source_name", url: str = "source_url") -> DataFrame:
    """Add the case- and accent-insensitive match key; rows with a NULL name or URL
    match nothing."""
    valid = F.col(name).isNotNull() & F.col(url).isNotNull()
    return df.withColumn("_valid", valid).withColumn("_n", T.insensitive(F.col(name))).withColumn(
        "_u", T.insensitive(F.col(url)))


def _registry_ids(registry: DataFrame) -> DataFrame:
    """Lowest id_config per insensitive (name, URL). Joins against it carry no
    broadcast hint: adaptive execution broadcasts it when its measured size is
    below the broadcast threshold, and shuffles otherwise."""
    return _keyed(registry).where("_valid").groupBy("_n", "_u").agg(F.min("id_config").alias("_id"))


def lookup_sources(registry: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each wanted (source_name, source_url): the lowest matching id_config,
    ignoring is_active; NULL when none matches."""
    ids = _registry_ids(registry)
    w = _keyed(wanted)
    joined = w.join(ids, ["_n", "_u"], "left")
    return joined.select(*wanted.columns, F.when(F.col("_valid"), F.col("_id")).cast("bigint").alias("id_config"))


def source_lookup(registry: DataFrame) -> DataFrame:
    """Each registry row resolved to the id a lookup by its name and URL returns."""
    rows = registry.select(F.col("id_config").alias("_self"), "source_name", "source_url")
    return lookup_sources(registry, rows).select(F.col("_self").cast("bigint").alias("id_config"),
                                                 F.col("id_config").alias("resolved_id"))


def register_sources(registry: DataFrame, wanted: DataFrame) -> DataFrame:
    """Get or create ids for an ordered list of wanted sources.

    ``wanted`` has source_name, source_url and ``_pos`` (its order). One row per
    distinct wanted pair: the lowest matching registry id, or else a new id shared
    by the wanted pairs that match each other; new ids exceed the registry maximum
    and increase in first-appearance order. ``created`` marks new ids. Existing
    registry rows are never changed. The wanted list and the registry are small
    (sources, not items)."""
    pairs = wanted.groupBy("source_name", "source_url").agg(F.min("_pos").alias("_pos"))
    keyed = _keyed(pairs)
    found = keyed.join(_registry_ids(registry), ["_n", "_u"], "left").select(
        "source_name", "source_url", "_pos",
        F.when(F.col("_valid"), F.col("_id")).alias("_id"),
        F.when(F.col("_valid"), F.col("_n")).alias("_gn"), F.when(F.col("_valid"), F.col("_u")).alias("_gu"),
        F.when(F.col("_valid"), F.lit(-1)).otherwise(F.col("_pos")).alias("_solo"))
    new = found.where(F.col("_id").isNull())
    groups = new.groupBy("_gn", "_gu", "_solo").agg(F.min("_pos").alias("_first"))
    base = registry.agg(F.coalesce(F.max("id_config"), F.lit(0)).cast("bigint").alias("_base"))
    numbered = groups.withColumn("_rank", F.row_number().over(Window.orderBy("_first"))).join(
        F.broadcast(base), how="cross").select(
        F.col("_gn").alias("_kn"), F.col("_gu").alias("_ku"), F.col("_solo").alias("_ks"),
        (F.col("_base") + F.col("_rank")).alias("_new_id"))
    cond = (F.col("_gn").eqNullSafe(F.col("_kn")) & F.col("_gu").eqNullSafe(F.col("_ku"))
            & (F.col("_solo") == F.col("_ks")))
    made = new.join(numbered, cond, "left").select(
        "source_name", "source_url", "_pos", F.col("_new_id").cast("bigint").alias("id_config"), F.lit(True).alias("created"))
    old = found.where(F.col("_id").isNotNull()).select(
        "source_name", "source_url", "_pos", F.col("_id").cast("bigint").alias("id_config"), F.lit(False).alias("created"))
    return old.unionByName(made).select("source_name", "source_url", "id_config", "created", "_pos")


def registry_dedupe(registry: DataFrame) -> DataFrame:
    """Registry rows naming the same source, grouped, with the canonical (lowest)
    id, all member ids and whether any member is active (three-valued)."""
    k = _keyed(registry).withColumn("_solo", F.when(~F.col("_valid"), F.col("id_config")))
    g = k.groupBy(F.when(F.col("_valid"), F.col("_n")).alias("_gn"), F.when(F.col("_valid"), F.col("_u")).alias("_gu"),
                  "_solo").agg(F.min("id_config").cast("bigint").alias("canonical_id"),
                               F.sort_array(F.collect_list(F.col("id_config").cast("bigint"))).alias("member_ids"),
                               F.max("is_active").alias("any_active"))
    return g.select("canonical_id", "member_ids", "any_active")


def _items(staging: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct (file_path, payload) items of staging (NULL paths equal each
    other), compared by content fingerprint, with their smallest stage_id."""
    fields = extra or []
    p = parse_items(staging, fields, ["stage_id", "device_id", "fetched_at", "run_id", "file_path"])
    return p.groupBy("file_path", "_fp1", "_fp2", "_fp_len").agg(
        F.min("stage_id").alias("stage_id"), F.min_by("device_id", "stage_id").alias("device_id"),
        F.min_by("fetched_at", "stage_id").alias("fetched_at"), F.min_by("run_id", "stage_id").alias("run_id"),
        *[F.min_by(c, "stage_id").alias(c) for c in fields])


def log_count_correction(run_log: DataFrame, staging: DataFrame, now: dt.datetime) -> DataFrame:
    """Audit counts corrected against staged items; update_at refreshed only where
    the count changes, created_at filled where NULL."""
    staged = _items(staging).where(F.col("file_path").isNotNull()).groupBy(
        times.last_segment(F.col("file_path")).alias("file_name")).agg(F.count(F.lit(1)).alias("_staged"))
    joined = run_log.join(staged, "file_name", "left")
    fix = (F.col("status") == F.lit("SUCCESS")) & F.col("_staged").isNotNull()
    total = F.when(fix, F.col("_staged")).otherwise(F.col("total_record")).cast("int")
    now_col = times.ntz_literal(now)
    out = joined.withColumn("_new", total)
    changed = ~F.col("_new").eqNullSafe(F.col("total_record"))
    return out.select(*[F.col(c) for c in run_log.columns if c not in ("total_record", "created_at", "update_at")],
                      F.col("_new").alias("total_record"),
                      F.coalesce(F.col("created_at"), now_col).alias("created_at"),
                      F.when(changed, now_col).otherwise(F.col("update_at")).alias("update_at"))


def run_log_reconcile(run_log: DataFrame, staging: DataFrame) -> DataFrame:
    """Runs logged but not staged, staged but not logged, and count mismatches."""
    logged = run_log.where((F.col("status") == "SUCCESS") & F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("log_rows"), F.max_by("total_record", "log_id").cast("int").alias("logged_count"))
    staged = _items(staging).where(F.col("file_path").isNotNull()).groupBy(
        times.last_segment(F.col("file_path")).alias("file_name")).agg(F.count(F.lit(1)).alias("staged_count"))
    j = logged.join(staged, "file_name", "full_outer").withColumn("log_rows", F.coalesce("log_rows", F.lit(0)))
    result = (F.when(F.col("staged_count").isNull(), "not_staged").when(F.col("log_rows") == 0, "not_logged")
              .when(F.col("logged_count") == F.col("staged_count"), "match").otherwise("count_mismatch"))
    return j.select("file_name", F.col("log_rows").cast("bigint"), "logged_count", "staged_count", result.alias("result"))


def scraper_run_reconcile(runs: DataFrame, staging: DataFrame) -> DataFrame:
    """Scraper-reported item counts against the items staged under each run id."""
    rows = parse_items(staging, [], ["run_id", "file_path"]).where(F.col("run_id").isNotNull())
    staged = rows.select("run_id", "file_path", "_fp1", "_fp2", "_fp_len").distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("staged_count"))
    rep = runs.select("run_id", F.col("status").alias("scraper_status"), F.col("item_count").cast("bigint").alias("reported_count"),
                      F.lit(True).alias("_known"))
    j = rep.join(staged, "run_id", "full_outer").withColumn("staged_count", F.coalesce("staged_count", F.lit(0)))
    result = (F.when(F.col("_known").isNull(), "unknown_run").when(F.col("reported_count") == F.col("staged_count"), "match")
              .when(F.col("staged_count") == 0, "not_staged").otherwise("mismatch"))
    return j.select("run_id", "scraper_status", "reported_count", F.col("staged_count").cast("bigint"), result.alias("result"))


def crawl_failure_daily(run_log: DataFrame) -> DataFrame:
    """Per day of extract_time: attempts, successes, failures, failure rate and the
    failing steps."""
    rows = run_log.where(F.col("extract_time").isNotNull())
    failed = F.col("status") == "FAILED"
    agg = rows.groupBy(F.to_date("extract_time").alias("date")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("status") == "SUCCESS", 1)).alias("successes"),
        F.count(F.when(failed, 1)).alias("failures"),
        F.array_sort(F.collect_set(F.when(failed, F.col("file_name")))).alias("failed_steps"))
    return agg.select("date", "attempts", "successes", "failures",
                      (F.col("failures").cast("double") / F.col("attempts").cast("double")).alias("failure_rate"),
                      "failed_steps")


def device_activity_daily(staging: DataFrame) -> DataFrame:
    """Per device and day: runs, distinct items and distinct videos."""
    rows = parse_items(staging, ["videoID"], ["device_id", "fetched_at", "file_path"])
    return rows.groupBy("device_id", times.date_key(F.col("fetched_at")).alias("dateKey")).agg(
        F.countDistinct("fetched_at").alias("runs"),
        F.countDistinct(F.struct("file_path", "_fp1", "_fp2", "_fp_len")).alias("items"),
        F.countDistinct("videoID").alias("videos"))


def repeated_staging_files(staging: DataFrame) -> DataFrame:
    """Run files with more staged rows than distinct items."""
    p = parse_items(staging, [], ["stage_id", "file_path"])
    per_item = p.groupBy("file_path", "_fp1", "_fp2", "_fp_len").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("stage_id").alias("_lo"), F.max("stage_id").alias("_hi"))
    per_file = per_item.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("_rows").alias("row_count"),
        F.min("_lo").alias("first_stage_id"), F.max("_hi").alias("last_stage_id"))
    return per_file.where(F.col("row_count") > F.col("item_count")).select(
        "file_path", "item_count", "row_count", (F.col("row_count") - F.col("item_count")).alias("repeated_rows"),
        "first_stage_id", "last_stage_id")


def staging_dedupe(staging: DataFrame) -> DataFrame:
    """Staging with each (file_path, raw_json) item kept once, at its smallest
    stage_id, all columns unchanged; items compare by exact text. Partial
    aggregation drops repeats inside each task before the shuffle."""
    cols = [c for c in staging.columns if c not in ("file_path", "raw_json")]
    kept = staging.groupBy("file_path", "raw_json").agg(F.min_by(F.struct(*cols), "stage_id").alias("_row"))
    return kept.select(*[F.col(f"_row.{c}").alias(c) if c in cols else F.col(c) for c in staging.columns])


STAGE_BLOCK = 1_000_000  # stage ids per block when scanning files in staging order


def late_file_report(staging: DataFrame, stage_block: int = STAGE_BLOCK) -> DataFrame:
    """Files staged after newer files of the same device, and how many those are.

    Of two fetch times, the newer one has a 1 in the highest binary digit in which they
    differ. So each file is put into one group per digit, with the files of its device whose
    higher digits are the same. Where it has a 0, the files staged before it that have a 1
    are newer ones, and each newer one is met in a single group. This needs running counts only,
    no pairs of files; they are taken within blocks of stage ids and then over the blocks."""
    files = staging.where(F.col("file_path").isNotNull()).groupBy("file_path").agg(
        F.min("device_id").alias("device_id"), F.min("fetched_at").alias("fetched_at"),
        F.min("stage_id").alias("first_stage_id")).dropna()
    files = files.withColumn("_t", F.timestamp_diff("MICROSECOND", F.expr(times.EPOCH_NTZ), F.col("fetched_at"))).withColumn(
        "_block", F.floor(F.col("first_stage_id") / stage_block))
    span = files.agg(F.min("_t").alias("_start"), F.length(F.bin(F.max("_t") - F.min("_t"))).alias("_digits"))
    placed = files.crossJoin(F.broadcast(span)).withColumn("_t", F.col("_t") - F.col("_start")).withColumn(
        "_digit", F.explode(F.expr("sequence(0, _digits - 1)"))).withColumn(
        "_higher", F.expr("shiftright(_t, _digit + 1)")).withColumn("_one", F.expr("shiftright(_t, _digit) & 1"))
    group = ["device_id", "_digit", "_higher"]
    in_block = Window.partitionBy(*group, "_block").orderBy("first_stage_id").rangeBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*group, "_block").agg(F.sum("_one").alias("_ones")).withColumn(
        "_before", F.coalesce(F.sum("_ones").over(earlier_blocks), F.lit(0))).drop("_ones")
    counted = placed.withColumn("_in_block", F.coalesce(F.sum("_one").over(in_block), F.lit(0))).where("_one = 0").join(
        blocks, [*group, "_block"])
    return counted.groupBy("file_path", "device_id", "fetched_at", "first_stage_id").agg(
        F.sum(F.col("_in_block") + F.col("_before")).alias("newer_files_before")).where("newer_files_before > 0")


# Jobs over the stored tables -------------------------------------------------

def _t(spark, root, name):
    return tables.scan(spark, root, name)


def source_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return source_lookup(_t(spark, root, tables.SOURCE_REGISTRY))


def source_register_job(spark: SparkSession, root: str, wanted: list[tuple[str, str]] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Resolve or create ids for the wanted sources and append new ones to a new
    registry folder as active."""
    registry = _t(spark, root, tables.SOURCE_REGISTRY)
    rows = [(n, u, i) for i, (n, u) in enumerate(wanted or DEFAULT_WANTED)]
    w = spark.createDataFrame(rows, "source_name string, source_url string, _pos long")
    out_dir = out_dir or session.fresh_dir(spark, "source_registry")
    result = tables.materialize(register_sources(registry, w), f"{out_dir}/resolved")
    added = result.where("created").groupBy("id_config").agg(  # spelt as where it appeared first
        F.min_by("source_name", "_pos").alias("source_name"), F.min_by("source_url", "_pos").alias("source_url")).select(
        F.col("id_config").cast("bigint"), "source_name", "source_url", F.lit(True).alias("is_active"))
    tables.write(registry.unionByName(added, allowMissingColumns=True), f"{out_dir}/registry")
    return result.orderBy("_pos").drop("_pos")


def registry_dedupe_job(spark: SparkSession, root: str) -> DataFrame:
    return registry_dedupe(_t(spark, root, tables.SOURCE_REGISTRY))


def log_count_correction_job(spark: SparkSession, root: str, out_dir: str | None = None,
                             now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Rewrite the audit log with corrected counts to a new folder."""
    out_dir = out_dir or session.fresh_dir(spark, "run_log")
    fixed = tables.materialize(log_count_correction(_t(spark, root, tables.RUN_LOG), _t(spark, root, tables.CRAWL_STAGING), now),
                               out_dir)
    return fixed.select("log_id", "total_record", "created_at", "update_at")


def run_log_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    return run_log_reconcile(_t(spark, root, tables.RUN_LOG), _t(spark, root, tables.CRAWL_STAGING))


def scraper_run_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    return scraper_run_reconcile(_t(spark, root, tables.SCRAPER_RUNS), _t(spark, root, tables.CRAWL_STAGING))


def crawl_failure_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return crawl_failure_daily(_t(spark, root, tables.RUN_LOG))


def device_activity_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return device_activity_daily(_t(spark, root, tables.CRAWL_STAGING))


def repeated_staging_files_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_staging_files(_t(spark, root, tables.CRAWL_STAGING))


def staging_dedupe_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated staging table to a new folder and return it."""
    out_dir = out_dir or session.fresh_dir(spark, "crawl_staging_dedup")
    return tables.materialize(staging_dedupe(_t(spark, root, tables.CRAWL_STAGING)), out_dir)


def late_file_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_file_report(_t(spark, root, tables.CRAWL_STAGING))
