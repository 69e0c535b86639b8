"""Approximate reports within their stated error, and the category model's
held-out accuracy, checked against exact computations."""
import math

from pyspark.sql import functions as F

from crawlhouse.functions import text as T
from crawlhouse.functions import times
from crawlhouse.operators.snapshots import day_snapshots, snapshots
from crawlhouse.plans import model, sketches
from crawlhouse.sources import tables


def _snap(spark, root, fields):
    return snapshots(tables.scan(spark, root, tables.CRAWL_STAGING), fields)


def test_daily_distinct_within_five_percent(spark, data_root):
    root = f"{data_root}/sf0.1"
    got = {r.dateKey: r for r in sketches.approx_daily_distinct_videos_job(spark, root).collect()}
    snap = _snap(spark, root, ["authorID"])
    exact = snap.groupBy(times.date_key(F.col("fetched_at")).alias("dateKey")).agg(
        F.countDistinct("videoID").alias("v"), F.countDistinct("authorID").alias("a")).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r.dateKey].videos - r.v) <= 0.05 * r.v
        assert abs(got[r.dateKey].authors - r.a) <= 0.05 * r.a


def test_play_quantiles_within_rank_error(spark, data_root):
    root = f"{data_root}/sf0.1"
    got = {r.dateKey: r for r in sketches.approx_play_quantiles_job(spark, root).collect()}
    day = day_snapshots(_snap(spark, root, ["playCount"]), ["playCount"]).where(F.col("playCount").isNotNull())
    values = {}
    for r in day.select("dateKey", "playCount").collect():
        values.setdefault(r.dateKey, []).append(r.playCount)
    assert set(values) == set(got)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].n == n
        for q, est in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark, data_root):
    root = f"{data_root}/sf0.1"
    snap = _snap(spark, root, ["hashtagNames"])
    total = snap.count()
    exact = {r.tag: r.f for r in snap.select(F.explode(T.lower_tags(F.col("hashtagNames"))).alias("tag")).groupBy(
        "tag").agg(F.count(F.lit(1)).alias("f")).collect()}
    got = {r.hashtag: r.est_count for r in sketches.hashtag_heavy_hitters_job(spark, root).collect()}
    assert len(got) <= 20
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * total
    top = sorted(exact.values(), reverse=True)[:20]
    for tag, f in exact.items():
        if f >= 0.01 * total and f >= top[-1] and f > (top[20] if len(top) > 20 else -1):
            assert tag in got


def test_category_model_holdout(spark, data_root):
    row = model.author_category_holdout_job(spark, f"{data_root}/sf0.1").first()
    assert row.train_creators >= 50 and row.test_creators >= 50
    assert row.accuracy >= 0.6


def test_category_model_covers_unlabelled(spark, data_root):
    root = f"{data_root}/sf0.01"
    pred = model.author_category_model_job(spark, root)
    snap = _snap(spark, root, ["authorID"])
    labelled = tables.scan(spark, root, tables.AUTHOR_CATEGORIES).select(F.col("author_id").alias("authorID"))
    want = snap.where(F.col("authorID").isNotNull()).select("authorID").distinct().join(labelled, "authorID", "left_anti")
    assert sorted(r.authorID for r in pred.collect()) == sorted(r.authorID for r in want.collect())
    cats = {r.category for r in tables.scan(spark, root, tables.AUTHOR_CATEGORIES).select("category").distinct().collect()}
    for r in pred.collect():
        assert r.category in cats and 0.0 <= r.confidence <= 1.0
