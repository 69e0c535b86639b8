"""The crawl cycle: register the source, read what the scraper returned, save
the run file, log the outcome and report it.

A scheduler starts one cycle per tick with a scraper client; this module also
replays the cycle over a manifest of past scraper runs, which is how the audit
trail of scheduled crawls is rebuilt at scale."""
from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.functions import times
from crawlhouse.plans import audit
from crawlhouse.sources import datasets, tables

FAILED_STEP = "Scraper Crawl"
FETCH_STEP = "Read Dataset"
SAVE_STEP = "Save File"


def crawl_outcomes(runs: DataFrame, items: DataFrame, registry: DataFrame, source: tuple[str, str],
                   now: dt.datetime, landing_dir: str | None = None) -> DataFrame:
    """One audit row per scraper run that ended.

    ``runs`` is the scraper run manifest (run_id, device_id, status, finished_at,
    ...); ``items`` the dataset items read for finished runs (run_id, pos, item).
    A SUCCEEDED run gets its run file (when ``landing_dir`` is given, one folder
    per run) and a SUCCESS row with the file name and item count; FAILED, ABORTED
    and TIMED-OUT runs get a FAILED row naming the step; RUNNING runs get none."""
    spark = runs.sparkSession
    wanted = spark.createDataFrame([(*source, 0)], "source_name string, source_url string, _pos long")
    id_config = audit.register_sources(registry, wanted).select("id_config").limit(1)
    ended = runs.where(F.col("status") != "RUNNING")
    per_run = items.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.struct("pos", "item"))).alias("_items"))
    stamp = F.coalesce("finished_at", "started_at")
    # Spark guesses the size of the items from that of the manifest they were read by, and would send all of them to every task.
    joined = ended.join(per_run.hint("merge"), "run_id", "left").withColumn(
        "file_name", times.run_file_name(F.col("device_id"), F.date_trunc("second", stamp)))
    if landing_dir:
        ok = joined.where(F.col("status") == "SUCCEEDED").select(
            "file_name", F.concat(F.lit("["), F.array_join(F.transform(F.coalesce("_items", F.array()), lambda x: x["item"]), ","),
                                  F.lit("]")).alias("body"))
        from crawlhouse.sources.landing import write_runs
        write_runs(ok, landing_dir)
    success = F.col("status") == "SUCCEEDED"
    now_col = times.ntz_literal(now)
    return joined.crossJoin(F.broadcast(id_config)).select(
        "run_id", F.col("id_config").cast("bigint"),
        F.when(success, F.col("file_name")).otherwise(F.lit(FAILED_STEP)).alias("file_name"),
        F.when(success, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        now_col.alias("extract_time"),
        F.when(success, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("total_record"),
        F.when(success, F.lit(None).cast("string")).otherwise(
            F.concat(F.lit("ValueError: run ended with status "), F.col("status"))).alias("error_message"))


def crawl_once(spark, registry: DataFrame, source: tuple[str, str], start_run: Callable[[], dict],
               fetch_page: datasets.PageFetcher, landing_dir: str, now: dt.datetime,
               notify: Callable[[dict], None] | None = None) -> DataFrame:
    """One scheduled cycle: ``start_run`` asks the scraper for posts and waits,
    returning the run record (run_id, dataset_id, device_id, status, started_at,
    finished_at, item_count, and ``error`` if it failed); items are read in parallel pages,
    each once; the run file and the audit row follow; ``notify`` receives the outcome.

    Whatever step fails, the audit row is FAILED and names it and the error."""
    schema = ("run_id string, dataset_id string, device_id string, status string, started_at timestamp_ntz, "
              "finished_at timestamp_ntz, item_count bigint")
    step = FAILED_STEP
    try:
        record = start_run()
        if record["status"] != "SUCCEEDED":
            raise ValueError(record.get("error") or f"run ended with status {record['status']}")
        runs = spark.createDataFrame([{k: v for k, v in record.items() if k != "error"}], schema)
        step = FETCH_STEP
        items = tables.materialize(datasets.read_datasets(datasets.finished_runs(runs), fetch_page),
                                   session.fresh_dir(spark, "crawl-items"))
        step = SAVE_STEP
        log = crawl_outcomes(runs, items, registry, source, now, landing_dir)
    except Exception as exc:  # the audit log and the notice are where a failed cycle is reported
        runs = spark.createDataFrame([(None, None, "device-unknown", "FAILED", now, now, 0)], schema)
        items = spark.createDataFrame([], datasets.ITEM_SCHEMA)
        log = crawl_outcomes(runs, items, registry, source, now).withColumns(
            {"file_name": F.lit(step), "error_message": F.lit(f"{type(exc).__name__}: {exc}"[:2000])})
    if notify is not None:
        notify(log.first().asDict())
    return log
