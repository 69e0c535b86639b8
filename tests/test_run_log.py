"""Outcomes written to the audit log."""
import datetime as dt

from crawlhouse.plans import runlog

LOG = ("log_id long, id_config long, file_name string, status string, extract_time timestamp_ntz, total_record int, "
       "error_message string, created_at timestamp_ntz, update_at timestamp_ntz")
REGISTRY = "id_config long, source_name string, source_url string, is_active boolean"


def test_backfill_registers_the_source_and_runs_once(spark, tmp_path):
    day = dt.datetime(2025, 12, 1)
    staging = spark.createDataFrame(
        [("/in/b.json", day, "{}"), ("/in/b.json", day, "{}"), ("/in/b.json", day, '{"id":1}'), ("/again/b.json", day, "{}"),
         ("/in/a.json", day, "{}"), ("/in/logged.json", day, "{}"), ("/in/failed.json", dt.datetime(2025, 11, 30), "{}"),
         (None, day, "{}")], "file_path string, fetched_at timestamp_ntz, raw_json string")
    log = spark.createDataFrame([(7, 1, "logged.json", "SUCCESS", day, 1, None, day, day),
                                 (9, 1, "failed.json", "FAILED", day, 0, "no", day, day),
                                 (8, 1, None, "SUCCESS", day, 0, None, day, day)], LOG)
    registry = spark.createDataFrame([(4, "other", "https://other.example", True)], REGISTRY)
    new = runlog.append_outcomes(runlog.unlogged_runs(staging, log), registry, log, str(tmp_path / "first"), day)
    assert [(r.log_id, r.id_config, r.file_name, r.total_record) for r in new.orderBy("log_id").collect()] == [
        (10, 5, "failed.json", 1), (11, 5, "a.json", 1), (12, 5, "b.json", 3)]
    sources = spark.read.parquet(str(tmp_path / "first/source_registry"))
    assert [tuple(r) for r in sources.collect()] == [(5, "shortvid", "https://www.shortvid.example", True)]
    again = runlog.append_outcomes(runlog.unlogged_runs(staging, log.unionByName(new)), registry.unionByName(sources),
                                   log.unionByName(new), str(tmp_path / "second"), day)
    assert again.count() == 0 and spark.read.parquet(str(tmp_path / "second/source_registry")).count() == 0
