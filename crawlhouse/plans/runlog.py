"""Writing to the audit log: crawl outcomes under a registered source, and staged runs that left no trace."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.functions import times
from crawlhouse.operators import keys
from crawlhouse.plans import audit
from crawlhouse.plans.landing import DEFAULT_NOW, DEFAULT_SOURCE
from crawlhouse.sources import tables


def append_outcomes(outcomes: DataFrame, registry: DataFrame, run_log: DataFrame, out_dir: str, now: dt.datetime,
                    source: tuple[str, str] = DEFAULT_SOURCE, order: tuple[str, ...] = ("extract_time", "file_name")) -> DataFrame:
    """Append crawl outcomes to the audit log; returns the rows as logged.

    ``outcomes`` has file_name, status, extract_time, total_record and error_message; further
    columns stay. A source the registry lacks is first written, as active, to
    ``out_dir/source_registry``, so no logged row names an unknown one. The rows go to
    ``out_dir/run_log``, numbered above ``run_log`` in ``order``, which starts with the extract time."""
    spark = outcomes.sparkSession
    wanted = spark.createDataFrame([(*source, 0)], "source_name string, source_url string, _pos long")
    found = audit.register_sources(registry, wanted).first()
    tables.append(spark.createDataFrame([(found.id_config, *source, True)] if found.created else [],
                                        "id_config long, source_name string, source_url string, is_active boolean"),
                  f"{out_dir}/source_registry")
    top = run_log.agg(F.coalesce(F.max("log_id"), F.lit(0)).cast("long").alias("_base"))
    numbered = keys.group_offsets(outcomes.withColumn("_one", F.lit(1)), order, "_one", top, F.to_date("extract_time"))
    stamp = times.ntz_literal(now)
    first = ["log_id", "id_config", "file_name", "status", "extract_time", "total_record", "error_message", "created_at", "update_at"]
    logged = numbered.withColumns({"log_id": F.col("_offset") + 1, "id_config": F.lit(found.id_config).cast("long"),
                                   "created_at": stamp, "update_at": stamp}).select(
        *first, *[c for c in outcomes.columns if c not in first])
    return tables.materialize(logged, f"{out_dir}/run_log")


def unlogged_runs(staging: DataFrame, run_log: DataFrame) -> DataFrame:
    """An outcome per staged run file that the log has no success of: its latest fetch time and its number of
    distinct items. Payloads are compared by fingerprint, so their text isn't shuffled."""
    items = staging.where("file_path IS NOT NULL").groupBy(
        "file_path", F.xxhash64("raw_json").alias("a"), F.xxhash64(F.lit("crawlhouse"), "raw_json").alias("b"),
        F.length("raw_json").alias("n")).agg(F.max("fetched_at").alias("fetched_at"))
    runs = items.groupBy(times.last_segment(F.col("file_path")).alias("file_name")).agg(
        F.max("fetched_at").alias("extract_time"), F.count(F.lit(1)).cast("int").alias("total_record"))
    logged = run_log.where("status = 'SUCCESS'").select("file_name").distinct()
    return runs.join(logged, "file_name", "left_anti").withColumns(
        {"status": F.lit("SUCCESS"), "error_message": F.lit(None).cast("string")})


def crawl_log_backfill_job(spark: SparkSession, root: str, out_dir: str | None = None, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Log every staged run that left no audit row, so that the log is complete; returns the new rows.
    Once they are part of the log, running again adds none."""
    log = tables.scan(spark, root, tables.RUN_LOG)
    missing = unlogged_runs(tables.scan(spark, root, tables.CRAWL_STAGING), log)
    return append_outcomes(missing, tables.scan(spark, root, tables.SOURCE_REGISTRY), log,
                           out_dir or session.fresh_dir(spark, "log-backfill"), now)
