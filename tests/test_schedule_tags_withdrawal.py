"""Planned crawls, hashtag pairs and withdrawn videos against results found by hand."""
import datetime as dt
import itertools
import json
import random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from crawlhouse.operators.snapshots import snapshots
from crawlhouse.plans import hashtags, schedule, withdrawal
from tests.test_rules import CRAWL_SCHEMA, crawl_rows, item

LIMITS = [(0, 59), (0, 23), (1, 31), (1, 12), (0, 6)]


def read_field(text, low, high):
    found = set()
    for part in text.split(","):
        body, _, step = part.partition("/")
        first, _, last = body.partition("-")
        if body == "*":
            first, last = low, high
        elif "/" in part and "-" not in body:
            raise ValueError(part)
        numbers = [str(first), str(last or first), step or ("" if "/" in part else "1")]
        if not all(n.isascii() and n.isdigit() for n in numbers):
            raise ValueError(part)
        first, last, step = map(int, numbers)
        if not low <= first <= last <= high or not step:
            raise ValueError(part)
        found |= set(range(first, last + 1, step))
    return found


def outcomes_by_hand(sources, log, zone):
    lo, hi = min(r[1] for r in log), max(r[1] for r in log)
    found, invalid = set(), set()
    for own, text, active in sources:
        if not active:
            continue
        try:
            parts = (text or "").split()
            minute, hour, day, month, weekday = [read_field(p, *l) for p, l in zip(parts, LIMITS, strict=True)]
        except ValueError:
            invalid.add(own)
            continue
        at, planned = lo.replace(second=0), []
        while at <= hi:
            clock = at.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone))
            if (at >= lo and clock.minute in minute and clock.hour in hour and clock.day in day and clock.month in month
                    and clock.weekday() in weekday):
                planned.append(at)
            at += dt.timedelta(minutes=1)
        for at, end in itertools.pairwise([*planned, dt.datetime.max]):
            states = [s for i, t, s in log if i == own and at <= t < end]
            found.add((own, at, len(states), "success" if "SUCCESS" in states else "failed" if states else "missed"))
    return found, invalid


@pytest.mark.parametrize("zone", ["Asia/Ho_Chi_Minh", "Europe/Berlin", "Asia/Kathmandu"])
def test_planned_crawls_equal_a_minute_by_minute_search(spark, zone):
    # Schedules and log rows made up for the test; Berlin puts its clocks back on 2025-10-26.
    texts = ["0 8 * * *", " 15,45  */6 * * * ", "7 1-5/2 * * 0-4", "*/20 2 26 10 *", "0 0 1 * 5", "59 23 31 12 6", "3 * 24-28 10,11 1,2,6",
             "60 1 * * *", "* * * *", "5/2 1 * * *", "1, 2 * * *", "*/0 1 * * *", "5-3 1 * * *", "bad cron", "", None, "0 1 * * 7", "-1 1 * * *",
             "99999999999 1 * * *", "*/99999999999 1 * * *"]
    sources = [(i, t, True) for i, t in enumerate(texts)] + [(50, "0 8 * * *", False), (51, "0 8 * * *", None)]
    rng, start = random.Random(4), dt.datetime(2025, 10, 23, 5, 30, 20)
    log = [(rng.choice([0, 1, 2, 3, 6, 50, 99]), start + dt.timedelta(seconds=rng.randrange(6 * 86_400)),
            rng.choice(["SUCCESS", "FAILED", "FAILED"])) for _ in range(400)] + [(0, dt.datetime(2025, 10, 25, 1), "SUCCESS")] * 2
    registry = spark.createDataFrame(sources, "id_config long, schedule_time string, is_active boolean")
    rows = spark.createDataFrame(log, "id_config long, extract_time timestamp_ntz, status string")
    want, invalid = outcomes_by_hand(sources, log, zone)
    found = {tuple(r) for r in schedule.schedule_adherence(registry, rows, zone).collect()}
    assert found == want
    assert {r.id_config for r in schedule.schedules(registry).where("NOT valid").collect()} == invalid
    assert schedule.schedule_adherence(registry, rows.limit(0), zone).count() == 0


def test_hashtag_pairs_equal_counts_by_hand(spark):
    rng = random.Random(6)
    t0 = dt.datetime(2025, 11, 1)
    tags = {v: rng.sample(["Fyp", "fyp", "", None, "b", "C", "ä", "Ä", "d", "日本"], rng.randrange(6)) + (["fyp"] if v % 2 else [])
            for v in range(60)}
    rows = [(v + 1, "d", t0, None, item(str(v), hashtags=[{"name": "old"}, {"name": "older"}]), f"/{v}", False) for v in tags]
    rows += [(v + 100, "d", t0 + dt.timedelta(days=1), None, item(str(v), hashtags=[{"name": n} for n in names]), f"/n{v}", False)
             for v, names in tags.items()]
    sets = [{n.lower() for n in names if n} for names in tags.values()]
    want = {}
    for a, b in itertools.combinations(sorted(set().union(*sets)), 2):
        n = sum({a, b} <= s for s in sets)
        if n:
            want[a, b] = (n, round(n * len(sets) / (sum(a in s for s in sets) * sum(b in s for s in sets)), 9))
    found = hashtags.hashtag_pairs(hashtags.video_tags(snapshots(crawl_rows(spark, rows), ["hashtagNames"]))).collect()
    assert {(r.tag_a, r.tag_b): (r.videos, round(r.lift, 9)) for r in found} == want


def test_withdrawn_videos_leave_staging_and_star(spark, tmp_path):
    # Scraper items made up for the test.
    day = lambda n: dt.datetime(2025, 11, n)
    own = lambda author, private: {"authorMeta": {"id": author, "name": "n", "privateAccount": private}}
    gone = lambda v: json.dumps({"url": f"https://x.example/@a/video/{v}?x=1", "error": "Post not found"})
    payloads = [
        (day(1), item("1")), (day(2), gone(1)),                                        # gone after its last snapshot
        (day(1), gone(2)), (day(2), item("2")),                                        # back again
        (day(1), item("3", **own("70", False))), (day(3), item("4", **own("70", True))),  # the creator went private
        (day(1), item("5", **own("71", True))), (day(2), item("6", **own("71", False))),  # and public again
        (day(1), gone(9)), (day(1), "junk"), (day(1), json.dumps({"url": "https://x.example", "error": "e"})),
    ]
    rows = [(i + 1, "d", at, None, text, f"/f{i}", False) for i, (at, text) in enumerate(payloads)]
    rows += [(50, "d", day(1), None, payloads[0][1], "/f0", None)]  # staged again
    staging = spark.createDataFrame(rows, CRAWL_SCHEMA)
    labels = spark.createDataFrame([], "author_id long, category string, assigned_at timestamp_ntz, source string")
    report = {tuple(r) for r in withdrawal.withdraw(staging, labels, str(tmp_path / "w")).collect()}
    assert report == {(1, 6000000000000000001, "unavailable", day(1), 3), (3, 70, "private", day(1), 1), (4, 70, "private", day(3), 1)}
    left = spark.read.parquet(str(tmp_path / "w" / "crawl_staging"))
    assert {tuple(r) for r in left.collect()} == {r for r in rows if r[0] not in (1, 2, 5, 6, 50)}
    star = {t: spark.read.parquet(str(tmp_path / "w" / "star" / t)) for t in ("fact_videos", "dim_videos", "dim_authors")}
    assert {r.videoID for r in star["dim_videos"].collect()} == {r.videoID for r in star["fact_videos"].collect()} == {2, 5, 6}
    assert star["dim_authors"].where(F.col("authorID") == 70).count() == 0
