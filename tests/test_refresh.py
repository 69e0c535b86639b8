"""The daily run: stopped and resumed, and run again on the tables it has updated."""
import datetime as dt

import pytest

from crawlhouse.plans import refresh, warehouse
from crawlhouse.sources import tables
from tests.helpers import rows_of

NOW = dt.datetime(2026, 1, 1)
PUBLISHED = ("new_items", "run_log", "new_sources", "considered", "processed", "dim_authors", "dim_videos", "dim_date", "fact_videos")


def test_stopped_runs_go_on_and_a_second_run_adds_nothing(spark, data_root, tmp_path, monkeypatch):
    scan = lambda name: tables.scan(spark, f"{data_root}/sf0.001", name)
    files, staging, registry, log, labels = (scan(n) for n in (
        "run_files", "crawl_staging", "source_registry", "run_log", "author_categories"))
    clean = refresh.refresh(files, staging, registry, log, labels, str(tmp_path / "clean"), NOW)
    want = {name: rows_of(clean[name]) for name in PUBLISHED}
    assert want["new_items"] and want["fact_videos"]
    assert {r.stage_id for r in clean["processed"].collect()} >= {r.stage_id for r in clean["new_items"].collect()}

    # Stop before the third, the sixth and the ninth write, each time in another attempt.
    write, left = tables.write, [0]

    def stopping(*args, **kwargs):
        left[0] -= 1
        if left[0] == 0:
            raise InterruptedError
        write(*args, **kwargs)

    monkeypatch.setattr(tables, "write", stopping)
    out = str(tmp_path / "stopped")
    for writes in (3, 4, 4):
        left[0] = writes
        with pytest.raises(InterruptedError):
            refresh.refresh(files, staging, registry, log, labels, out, NOW)
        assert refresh.Release(spark, out).read() is None
    left[0] = -1
    resumed = refresh.refresh(files, staging, registry, log, labels, out, NOW)
    assert {name: rows_of(resumed[name]) for name in PUBLISHED} == want
    assert rows_of(refresh.refresh(files, staging, registry, log, labels, out, NOW)["fact_videos"]) == want["fact_videos"]

    updated = refresh.with_new_items(staging, clean["new_items"], clean["processed"])
    again = refresh.refresh(files, updated, registry, log.unionByName(clean["run_log"], allowMissingColumns=True), labels,
                            str(tmp_path / "again"), NOW)
    assert again["new_items"].count() == again["processed"].count() == 0
    assert rows_of(again["fact_videos"]) == want["fact_videos"]


def test_nothing_is_published_when_the_star_is_wrong(spark, data_root, tmp_path, monkeypatch):
    def fail(star):
        raise ValueError("duplicate keys")

    monkeypatch.setattr(warehouse, "check_star", fail)
    with pytest.raises(ValueError):
        refresh.warehouse_refresh_job(spark, f"{data_root}/sf0.001", str(tmp_path / "r"))
    assert refresh.Release(spark, str(tmp_path / "r")).read() is None
