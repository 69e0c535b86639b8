"""Graph operators against brute force on small graphs built here."""
import numpy as np

from crawlhouse.operators import graph


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (12, 11), (5, 5), (20, 21), (21, 22), (22, 20), (30, 40), (40, 30)]
    nodes = sorted({x for e in edges for x in e} | {99, 7})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for n in nodes:
        want[n] = min(m for m in nodes if find(m) == find(n))
    ndf = spark.createDataFrame([(n,) for n in nodes], "id long")
    edf = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in graph.connected_components(ndf, edf).collect()}
    assert got == want


def test_long_chain_converges(spark):
    n = 60
    edges = [(i, i + 1) for i in range(n)][::-1]
    ndf = spark.createDataFrame([(i,) for i in range(n + 1)], "id long")
    edf = spark.createDataFrame(edges, "src long, dst long")
    got = {r.component for r in graph.connected_components(ndf, edf).collect()}
    assert got == {0}


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 2.0), (1, 3, 1.0), (2, 3, 1.0), (3, 1, 1.0), (4, 3, 5.0), (2, 5, 1.0)]  # 5 has no out-edges
    ids = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
        r = (1 - 0.85) / n + 0.85 * (p @ r + dangling / n)
    got = {row.id: row.score for row in graph.pagerank(spark.createDataFrame(edges, "src long, dst long, weight double")).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in ids:
        assert abs(got[v] - r[idx[v]]) < 1e-8


def test_distributed_dense_rank_matches_window(spark):
    import random
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from crawlhouse.operators.ranking import dense_rank_desc
    rnd = random.Random(7)
    rows = [(d, a, rnd.choice([None, 0, 5, 5, 10, rnd.randint(0, 50)])) for d in range(3) for a in range(200)]
    df = spark.createDataFrame(rows, "day int, author int, plays long")
    got = dense_rank_desc(df, ["day"], "plays")
    w = Window.partitionBy("day").orderBy(F.col("plays").desc())
    want = df.where(F.col("plays").isNotNull()).withColumn("rank", F.dense_rank().over(w).cast("int"))
    want = want.unionByName(df.where(F.col("plays").isNull()).withColumn("rank", F.lit(None).cast("int")))
    assert sorted(map(tuple, got.select("day", "author", "plays", "rank").collect()), key=repr) == \
        sorted(map(tuple, want.select("day", "author", "plays", "rank").collect()), key=repr)
