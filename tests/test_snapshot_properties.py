"""Snapshot de-duplication, latest values and the fact against a brute force on
generated staging tables (made-up payloads) with re-staged copies, fetch-time
ties across files and late files."""
import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from crawlhouse.operators.snapshots import latest, snapshots
from crawlhouse.plans import warehouse

SCHEMA = "stage_id long, device_id string, fetched_at timestamp_ntz, run_id string, raw_json string, file_path string, processed boolean"
T0 = dt.datetime(2025, 11, 1)

item = st.tuples(st.sampled_from(["7000000000000000001", "7000000000000000002", "7000000000000000003"]),
                 st.one_of(st.none(), st.integers(0, 5)))
files = st.lists(st.tuples(st.sampled_from(["d1", "d2"]), st.integers(0, 2), st.lists(item, min_size=1, max_size=3)),
                 min_size=1, max_size=5)


def build(spec, restage):
    rows, sid = [], 0
    for i, (dev, hour, items) in enumerate(spec):
        path = f"/l/{dev}/{dev}_run_{i}.json"
        for vid, plays in items:
            sid += 1
            payload = json.dumps({"id": vid, "playCount": plays, "authorMeta": {"id": "6000000000000000001"}})
            rows.append((sid, dev, T0 + dt.timedelta(hours=hour), None, payload, path, False))
    for i in restage:
        if i < len(spec):
            for r in [r for r in rows if r[5] == f"/l/{spec[i][0]}/{spec[i][0]}_run_{i}.json" and r[0] <= len(rows)]:
                sid += 1
                rows.append((sid, *r[1:]))
    return rows


def brute(rows):
    first = {}
    for r in rows:
        key = (r[5], r[4])
        if key not in first or r[0] < first[key][0]:
            first[key] = r
    snaps = list(first.values())
    latest_by_video = {}
    for r in snaps:
        vid = json.loads(r[4])["id"]
        if vid not in latest_by_video or (r[2], r[0]) > (latest_by_video[vid][2], latest_by_video[vid][0]):
            latest_by_video[vid] = r
    fact = {}
    for r in snaps:
        vid = json.loads(r[4])["id"]
        k = (vid, r[1], r[2])
        if k not in fact or r[0] > fact[k][0]:
            fact[k] = r
    return ({int(v): json.loads(r[4])["playCount"] for v, r in latest_by_video.items()},
            {(int(k[0]), r[0], json.loads(r[4])["playCount"]) for k, r in fact.items()})


@settings(max_examples=20, deadline=None)
@given(files, st.lists(st.integers(0, 4), max_size=3))
def test_latest_and_fact_match_brute_force(spark, spec, restage):
    rows = build(spec, restage)
    df = spark.createDataFrame(rows, SCHEMA)
    snap = snapshots(df, ["authorID", "playCount", "diggCount", "shareCount", "commentCount", "collectCount"])
    got_latest = {r.videoID: r.playCount for r in latest(snap, ["videoID"], ["playCount"]).collect()}
    got_fact = {(r.videoID, r.interactionID, r.playCount) for r in warehouse.fact_videos(snap).collect()}
    want_latest, want_fact = brute(rows)
    assert got_latest == want_latest
    assert got_fact == want_fact
