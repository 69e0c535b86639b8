"""Hand-written edge cases for the semantic rules, on small rows built here.
All payloads, names and URLs below are made up for the tests."""
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from crawlhouse.operators.snapshots import COUNTERS, snapshots
from crawlhouse.plans import analytics, audit, creators, quality, warehouse

FEED_SCHEMA = "feed_id long, device_id string, fetched_at timestamp_ntz, file_path string, processed boolean, raw_json string"
CRAWL_SCHEMA = "stage_id long, device_id string, fetched_at timestamp_ntz, run_id string, raw_json string, file_path string, processed boolean"
T0 = dt.datetime(2025, 11, 1, 8, 0, 0)


def feed_rows(spark, payloads, processed=False):
    rows = [(i + 1, "feed-1", T0, "/feed/a.json", processed if not isinstance(processed, list) else processed[i],
             p if isinstance(p, str) else json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def item(vid, author="6000000000000000001", name="a", plays=10, **extra):
    d = {"id": vid, "authorMeta": {"id": author, "name": name, "avatar": "https://img.example.invalid/a"},
         "playCount": plays, "diggCount": 1, "shareCount": 1, "commentCount": 1, "collectCount": 1,
         "createTime": 1700000000, "text": "t", "hashtags": [{"name": "x"}]}
    d.update(extra)
    return json.dumps(d)


def crawl_rows(spark, rows):
    return spark.createDataFrame(rows, CRAWL_SCHEMA)


def test_source_matching_ignores_case_and_accents(spark):
    reg = spark.createDataFrame([(1, "Café", "https://x.example", "/a", True)],
                                "id_config long, source_name string, source_url string, file_path string, is_active boolean")
    wanted = spark.createDataFrame([("cafe", "https://X.example", 0), ("Café", "https://x.example", 1),
                                    ("cafe ", "https://x.example", 2)], "source_name string, source_url string, _pos long")
    got = {r._pos: (r.id_config, r.created) for r in audit.register_sources(reg, wanted).collect()}
    assert got[0] == (1, False) and got[1] == (1, False) and got[2] == (2, True)


def test_late_file_never_overwrites_latest(spark):
    late = dt.datetime(2025, 11, 1)
    new = dt.datetime(2025, 11, 5)
    rows = crawl_rows(spark, [
        (1, "d", new, None, item("7000000000000000001", plays=500), "/l/d_run_05112025T000000Z.json", True),
        (2, "d", late, None, item("7000000000000000001", plays=900), "/l/d_run_01112025T000000Z.json", True),
    ])
    snap = snapshots(rows, ["authorID", "authorName", *COUNTERS])
    got = analytics.engagement_by_author(snap).first()
    assert got.plays == 500
    assert warehouse.fact_videos(snapshots(rows, ["authorID", *COUNTERS], ("stage_id", "device_id", "fetched_at", "file_path"))).count() == 2


def test_counter_drop_and_restaged_copy(spark):
    p1 = item("7000000000000000002", plays=300)
    rows = crawl_rows(spark, [
        (1, "d", T0, None, p1, "/l/a.json", True),
        (2, "d", T0 + dt.timedelta(hours=1), None, item("7000000000000000002", plays=200), "/l/b.json", True),
        (3, "d", T0, None, p1, "/l/a.json", False),
    ])
    snap = snapshots(rows, list(COUNTERS))
    assert snap.count() == 2
    drops = quality.counter_drop_report(snap).collect()
    assert [(r.stage_id, r.prev_stage_id, r.dropped) for r in drops] == [(2, 1, ["playCount"])]


def test_orphans_ignore_null_keys(spark):
    from crawlhouse.operators import keys
    child = spark.createDataFrame([(1, None), (2, 7), (3, 9)], "id long, fk long")
    parent = spark.createDataFrame([(7,)], "pk long")
    got = [(r.key_value, r.row_count) for r in keys.orphans(child, parent, "fk", "pk", "c").collect()]
    assert got == [("9", 1)]


def test_long_author_name_rejected(spark):
    rows = crawl_rows(spark, [(1, "d", T0, None, item("7000000000000000004", name="n" * 256), "/l/a.json", False),
                              (2, "d", T0, None, item("7000000000000000005", name="é" * 255), "/l/a.json", False)])
    got = {r.stage_id: r.reasons for r in quality.column_violations(rows).collect()}
    assert got[1] == ["author_name_too_long"] and got[2] == []


def test_column_check_reads_each_payload_once(spark, capsys):
    # made-up payloads; the values of the first keep every limit, those of the others have unusual types
    payloads = [item("7000000000000000006"), '{"authorMeta": {"name": 1.%s}}' % ("0" * 300), '{"diggCount": 3000000000, "shareCount": "3000000000"}',
                '{"diggCount": 3000000000, "diggCount": 1}', '{"commentCount": -3e9, "collectCount": null}', '{"diggCount": 3000000000} x']
    rows = crawl_rows(spark, [(i, "d", T0, None, p, "/l/a.json", False) for i, p in enumerate(payloads)])
    rejected = quality.staging_column_check(rows)
    assert {r.stage_id: r.reasons for r in rejected.collect()} == {
        1: ["author_name_too_long"], 2: ["digg_out_of_range"], 4: ["comment_out_of_range"], 5: ["raw_json_invalid"]}
    capsys.readouterr()
    rejected.explain()
    assert capsys.readouterr().out.count('"~$1"') == 1


def test_staging_dedupe_is_idempotent(spark, data_root):
    from crawlhouse.sources import tables
    staging = tables.scan(spark, f"{data_root}/odd", tables.CRAWL_STAGING)
    once = audit.staging_dedupe(staging)
    twice = audit.staging_dedupe(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_datasets_are_read_to_their_end(spark, tmp_path):
    from crawlhouse.sources import datasets
    # made-up datasets whose reported item counts are too small or missing
    runs = spark.createDataFrame([("r1", "d1", 2), ("r2", "d2", None), ("r3", "d3", 120), ("r4", "none", 60)],
                                 "run_id string, dataset_id string, item_count bigint")
    items = spark.range(120).selectExpr("id AS pos", "concat('{\"n\": ', id, '}') AS item").crossJoin(
        spark.createDataFrame([("d1",), ("d2",), ("d3",)], "dataset_id string"))
    datasets.export_pages(items, str(tmp_path / "pages"), 50)
    got = datasets.read_datasets(runs, datasets.folder_page_fetcher(str(tmp_path / "pages")), page_size=50).collect()
    assert sorted((r.run_id, r.pos, r.item) for r in got) == sorted(
        (run, i, f'{{"n": {i}}}') for run in ("r1", "r2", "r3") for i in range(120))


def test_pages_are_handed_on_before_all_are_fetched(spark):
    from crawlhouse.sources import datasets
    runs = spark.createDataFrame([("r1", "d1", 400)], "run_id string, dataset_id string, item_count bigint")

    def fetch_page(dataset, offset, limit):  # made-up items of a megabyte each, which tell the memory in use
        with open("/proc/self/statm") as statm:
            used = int(statm.read().split()[1]) * 4096 >> 20
        return [str(used).ljust((1 << 20) + i) for i in range(limit)] if offset < 400 else []

    read = datasets.read_datasets(runs, fetch_page, page_size=4, partitions=1)
    got = read.selectExpr("pos", "CAST(trim(item) AS long) AS mb").collect()
    assert [r.pos for r in got] == list(range(400))
    assert max(r.mb for r in got) - got[0].mb < 200


def test_items_of_runs_are_not_broadcast(spark, tmp_path, capsys):
    # made-up run whose items look small to the planner
    from crawlhouse.plans import crawl
    runs = spark.createDataFrame([("r1", "device-1", "SUCCEEDED", T0, T0), ("r2", "device-2", "SUCCEEDED", T0, T0)],
                                 "run_id string, device_id string, status string, started_at timestamp_ntz, finished_at timestamp_ntz")
    items = spark.range(3).selectExpr("concat('r', 1 + id div 3) AS run_id", "2 - id AS pos", "concat('{\"é\": ', 2 - id, '}') AS item")
    registry = spark.createDataFrame([(1, "s", "u", True)], "id_config long, source_name string, source_url string, is_active boolean")
    log = crawl.crawl_outcomes(runs, items, registry, ("s", "u"), T0, str(tmp_path))
    assert {r.run_id: (r.status, r.total_record) for r in log.collect()} == {"r1": ("SUCCESS", 3), "r2": ("SUCCESS", 0)}
    assert sorted(p.read_text("utf-8") for p in tmp_path.glob("*.json")) == ['[]', '[{"é": 0},{"é": 1},{"é": 2}]']
    capsys.readouterr()
    log.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [run_id" in plan and "BroadcastHashJoin [run_id" not in plan


def test_copies_take_the_values_of_their_first_row(spark):
    from crawlhouse.operators.snapshots import snapshots
    payload = json.dumps({"id": "7000000000000000100"})
    rows = [(3, "late", T0 + dt.timedelta(days=2), None, payload, None, False), (1, "first", T0, None, payload, None, False),
            (2, None, T0 + dt.timedelta(days=1), None, payload, None, False)]
    assert [(r.stage_id, r.device_id, r.fetched_at) for r in snapshots(spark.createDataFrame(rows, CRAWL_SCHEMA)).collect()] == [
        (1, "first", T0)]


def test_lookalikes_of_json(spark):
    from crawlhouse.functions import json as J
    cases = {'{"a": 1}': (True, True), '{"a": 1, "a": 2}': (True, True), '{"a": "b': (False, False), ' \n{"a": 1} ': (True, True),
             '{"a": 1} xx': (False, False), "[1]": (False, True), "1]": (False, False), "": (False, False), "1, 2": (False, False)}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = {r.t: (r.o, r.j) for r in df.select("t", J.is_object_text("t").alias("o"), J.is_json_text("t").alias("j")).collect()}
    assert got == cases


def test_json_values_keep_their_source_text(spark):
    from crawlhouse.functions import json as J
    cases = {  # value in a payload: (text, JSON text)
        "1.50": ("1.50", "1.50"), "1e3": ("1e3", "1e3"), "-0": ("-0", "-0"), "12345678901234567890123.10": ("12345678901234567890123.10",) * 2,
        "null": ("null", "null"), '"null"': ("null", '"null"'), "true": ("true", "true"), '"#1.5"': ("#1.5", '"#1.5"'),
        '"~a \\"1\\" \\u00e9\\n"': ('~a "1" é\n', '"~a \\"1\\" é\\n"'), '""': ("", '""'),
        '{"x": 1.50, "y": [1e2, "3", "#4", null, "\\"5", {}]}': ('{"x":1.50,"y":[1e2,"3","#4",null,"\\"5",{}]}',) * 2,
        '1, "a": 2.0': ("2.0", "2.0"), '1, "b": "' + '\\"7' * 20_000 + '"': ("1", "1"),
    }
    rows = [(t, '{"n": "0", "a": ' + t + "}") for t in cases]
    value = J.fields(F.col("m"), "a", "b")
    df = spark.createDataFrame(rows, "t string, j string").withColumn("m", J.marked("j"))
    got = {r.t: (r.text, r.source) for r in df.select("t", J.text_of(value["a"]).alias("text"), J.json_of(value["a"]).alias("source")).collect()}
    assert got == cases
    assert df.select(value["b"].alias("b")).where("b IS NULL").count() == len(cases) - 1


def test_late_files_with_small_blocks_match_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows, sid = [], 0
    for i in range(60):
        dev = rnd.choice(["d1", "d2"])
        t = T0 + dt.timedelta(hours=rnd.randint(0, 24 * 6))
        for _ in range(rnd.randint(1, 3)):
            sid += 1
            rows.append((sid, dev, t, None, "{}", f"/l/{dev}/f{i}.json", False))
    rnd.shuffle(rows)
    rows = [(i + 1, *r[1:]) for i, r in enumerate(sorted(rows, key=lambda r: rnd.random()))]
    df = spark.createDataFrame(rows, CRAWL_SCHEMA)
    got = {r.file_path: r.newer_files_before for r in audit.late_file_report(df, stage_block=7).collect()}
    files = {}
    for r in rows:
        f = files.setdefault(r[5], [r[1], r[2], r[0]])
        f[2] = min(f[2], r[0])
    want = {}
    for p, (dev, t, s) in files.items():
        n = sum(1 for q, (d2, t2, s2) in files.items() if d2 == dev and t2 > t and s2 < s)
        if n:
            want[p] = n
    assert got == want


def test_creator_growth_carries_values_forward(spark):
    def row(stage, month, video, fans, plays):
        own = {"id": "7000000000000000001", "name": "a", "fans": fans}
        return (stage, "d", dt.datetime(2025, month, 5), None, item(video, plays=plays, authorMeta=own), f"/f{stage}", False)

    rows = [row(1, 9, "1", None, None), row(2, 10, "1", 100, 10), row(3, 10, "2", 110, 5), row(4, 12, "1", None, 30),
            row(5, 12, "3", None, 7)]
    snap = snapshots(crawl_rows(spark, rows), ["authorID", "fans", "playCount"])
    got = [tuple(r)[1:] for r in creators.creator_growth_monthly(snap).orderBy("month").collect()]
    # Video 2 isn't met in December but keeps its plays; video 3 is new and adds no growth.
    assert got == [(dt.date(2025, 9, 1), None, None, None, None), (dt.date(2025, 10, 1), 110, None, 15, None),
                   (dt.date(2025, 12, 1), 110, 0, 42, 20)]
    weekly = [tuple(r)[1:] for r in creators.creator_reach_weekly(snap).orderBy("week_start").collect()]
    assert weekly == [(dt.date(2025, 9, 1), 1, None, None), (dt.date(2025, 9, 29), 2, 110, None),
                      (dt.date(2025, 12, 1), 2, 110, 20)]
