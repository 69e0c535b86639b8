"""Keyed tables in buckets and the index of staged paths, on rows made up for the tests."""
import os

from pyspark.sql import functions as F

from crawlhouse.streaming.paths import PathIndex


def greatest(stored, rows):
    both = rows if stored is None else stored.unionByName(rows)
    return both.groupBy("k").agg(F.max("v").alias("v"))


def stored_buckets(path):
    return sorted(f"{folder}/{b}" for folder in os.listdir(f"{path}/data") for b in os.listdir(f"{path}/data/{folder}")
                  if b.startswith("_bucket="))


def test_new_files_read_next_to_no_index_buckets(spark, tmp_path):
    index = PathIndex(spark, str(tmp_path / "p"), 16)
    paths = lambda start, end: spark.range(start, end).selectExpr("concat('/runs/', id, '.json') AS file_path")
    assert index.known(paths(0, 5)).count() == 0
    index.fill(paths(0, 20_000).unionByName(paths(0, 10)), {"stage_id": 7})
    index.fill(paths(90_000, 90_010), {"stage_id": 9})
    assert index.highest() == {"stage_id": 7}
    assert index.candidates(paths(30_000, 31_000)).count() < 20
    assert {r[0] for r in index.known(paths(19_995, 20_005)).collect()} == {f"/runs/{i}.json" for i in range(19_995, 20_000)}
    index.add(paths(20_000, 20_002), 0, {"stage_id": 8})
    assert index.known(paths(20_000, 20_003)).count() == 2 and index.known(paths(20_000, 20_003), before=0).count() == 0
    assert index.highest() == {"stage_id": 8} and index.highest(0) == {"stage_id": 7}
