"""Nearest vectors: a set of query rows searched against all rows, block by block.

Rows are dealt into blocks of bounded size, each indexed once. The queries stream past every
block in small batches, and only the best few rows of each query leave it.
Copies of a vector are one row with its smallest ids, so any number of them costs one
comparison."""
from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.llm.blocks import Answer, matrix, stream_past
from crawlhouse.sources import tables

#: (query vectors, how many) -> for each query, indices of rows that may be among its best.
Search = Callable[[np.ndarray, int], list[np.ndarray]]
#: Row vectors -> a search among them.
Index = Callable[[np.ndarray], Search]
#: (row vectors, query vector) -> exact scores.
Score = Callable[[np.ndarray, np.ndarray], list]

ROW_BLOCK = 16_384


def finite(vector: Column) -> Column:
    """Whether a vector has components, none of them NULL, NaN or infinite."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def search_blocks(vectors: DataFrame, is_query: Column, k: int, index: Index, score: Score, score_type: str,
                  row_block: int = ROW_BLOCK) -> DataFrame:
    """The ``k`` best rows of each query row but itself: (``query_id``, ``rank``, ``vec_id``, ``score``).

    ``vectors`` has ``vec_id`` and ``vector``; shorter vectors are filled up with zeros. Equal scores go to the
    smaller ``vec_id``."""
    spark, best = vectors.sparkSession, k + 1
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    members = vectors.where("vec_id IS NOT NULL").select("vec_id", "vector").distinct()
    rows = tables.materialize(
        members.withColumn("at", F.row_number().over(by_vector)).where(F.col("at") <= best)
        .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), session.fresh_dir(spark, "vectors"))
    asked = tables.materialize(members.where(is_query), session.fresh_dir(spark, "vector-queries"))
    queries = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    blocks = max(1, math.ceil(count / row_block))
    number = vectors.schema["vector"].dataType.elementType
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast(number), F.lit(width or 0) - F.size("vector"))).alias("vector")

    def prepare(block: pa.Table) -> Answer:
        x, ids = matrix(block.column("vector").combine_chunks()), block.column("ids").to_pylist()
        search = index(x)

        def answer(queries: pa.RecordBatch) -> pa.RecordBatch:
            q, result = matrix(queries.column("vector")), []
            for query, vector, near in zip(queries.column("query").to_pylist(), q, search(q, best)):
                scored = [(-s, i) for s, j in zip(score(x[near], vector), near) for i in ids[j]]
                result += [(query, i, -s) for s, i in heapq.nsmallest(best, scored)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*result)], ["query", "vec_id", "score"])

        return answer

    own_block = F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int").alias("block")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    hits = stream_past(rows.select("ids", filled, own_block), queries.select("query", filled, every_block), "block", prepare,
                       f"query long, vec_id long, score {score_type}")
    order = [F.desc("score"), F.asc("vec_id")]
    top = hits.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(
        F.col("rank") <= best).drop("rank")
    own = asked.join(queries, "vector").select(F.col("vec_id").alias("query_id"), "query")
    others = own.join(top, "query").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return others.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


# --- cosine, by a forest of random-projection trees -------------------------------------------------

class ProjectionForest:
    """Trees that halve the rows again and again at the median of their projection on a
    random direction, down to leaves of ``leaf`` rows."""

    def __init__(self, x: np.ndarray, trees: int, leaf: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.n, self.depth = len(x), max(0, math.ceil(math.log2(max(1, len(x)) / leaf)))
        # One direction per tree and level: a row's projections are a single product.
        self.directions = rng.standard_normal((trees, self.depth, x.shape[1]))
        self.splits, self.leaves = [], []
        for directions in self.directions:
            parts, splits = [np.arange(self.n)], []
            for direction in directions:
                projected, halves, at = x @ direction, [], []
                for part in parts:
                    middle = len(part) // 2
                    part = part[np.argpartition(projected[part], middle)] if len(part) > 1 else part
                    at.append(projected[part[middle]] if len(part) else 0.0)
                    halves += [part[:middle], part[middle:]]
                parts = halves
                splits.append(np.array(at))
            self.splits.append(splits)
            self.leaves.append(parts)

    def search(self, queries: np.ndarray, share: float) -> list[np.ndarray]:
        """For each query the rows of the leaves nearest to it, ``share`` of all rows or more.

        All trees share one priority queue. A branch on the far side of a split waits
        there with its distance from the split; the nearest one is opened next."""
        projected = np.einsum("tld,qd->qtl", self.directions, queries)
        wanted, found = share * self.n, []
        for own in projected.tolist():
            taken, seen = np.zeros(self.n, bool), 0
            queue = [(0.0, tree, 0, 0) for tree in range(len(own))]
            while queue and seen < wanted:
                far, tree, level, node = heapq.heappop(queue)
                while level < self.depth:
                    gap = own[tree][level] - self.splits[tree][level][node]
                    near = int(gap >= 0)
                    heapq.heappush(queue, (max(far, abs(gap)), tree, level + 1, 2 * node + 1 - near))
                    level, node = level + 1, 2 * node + near
                taken[self.leaves[tree][node]] = True
                seen = int(taken.sum())
            found.append(np.flatnonzero(taken))
        return found


def _cosines(x: np.ndarray, q: np.ndarray) -> list[float]:
    """Cosines in double precision, each sum rounded once, so that equal ones tie."""
    size = lambda v: math.sqrt(math.fsum((v * v).tolist()))
    own = size(q)
    return [math.fsum((row * q).tolist()) / (size(row) * own) for row in x]


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int = 5, trees: int = 12, leaf: int = 64,
                      share: float = 0.65, key: str = "vec_id", vector: str = "embedding",
                      row_block: int = ROW_BLOCK) -> DataFrame:
    """Approximate nearest neighbours by cosine: (``query_id``, ``rank``, ``vec_id``, ``score``).

    Each block of rows gets its own forest; a query gathers the leaves nearest to it
    until it has ``share`` of the block and ranks their rows by exact cosine. The default suits vectors without any
    clusters, whose neighbours lie scattered; clustered ones are found with far less.

    Vectors that are NULL, empty, zero, or hold a NULL or non-finite component take no
    part, as rows or queries. Copies all count and rank by their ids. A query with fewer than
    ``k`` other rows gets these; an empty table gives an empty result."""
    body = F.transform(vector, lambda x: x.cast("double"))
    usable = vectors.where(finite(F.col(vector)) & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).alias("vec_id"), body.alias("vector"))

    def index(x: np.ndarray) -> Search:
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        forest = ProjectionForest(unit, trees, leaf)

        def search(q: np.ndarray, best: int) -> list[np.ndarray]:
            q = q / np.linalg.norm(q, axis=1, keepdims=True)
            near = []
            for vector, rows in zip(q, forest.search(q, share)):
                cosines = unit[rows] @ vector
                if len(rows) > best:  # what ties with the last one, up to rounding, is scored too
                    rows = rows[cosines >= np.partition(cosines, -best)[-best] - 1e-12]
                near.append(rows)
            return near

        return search

    return search_blocks(usable, is_query, k, index, _cosines, "double", row_block)


# --- integer inner product, by vector approximation -------------------------------------------------

class ApproximationFile:
    """Rows as cell numbers, ``2 ** bits`` cells of equal population per dimension, with the
    least and greatest value in each cell."""

    def __init__(self, x: np.ndarray, bits: int):
        self.x, cells = x, 2 ** bits
        edges = np.quantile(x, np.linspace(0, 1, cells + 1)[1:-1], axis=0, method="nearest")
        self.cells = np.stack([np.searchsorted(e, v, side="right") for e, v in zip(edges.T, x.T)], 1).astype(np.uint8)
        self.low = np.full((cells, x.shape[1]), np.inf)
        self.high = np.full((cells, x.shape[1]), -np.inf)
        dims = np.broadcast_to(np.arange(x.shape[1]), x.shape)
        np.minimum.at(self.low, (self.cells, dims), x)
        np.maximum.at(self.high, (self.cells, dims), x)
        self.greatest = np.abs(x).max(axis=0).astype(float)

    def bounds(self, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each row and query, read from the cells."""
        dims = np.arange(self.x.shape[1])
        low, high = self.low[self.cells, dims], self.high[self.cells, dims]
        up, down = np.maximum(q, 0).astype(float), np.minimum(q, 0).astype(float)
        rounding = 1e-12 * (np.abs(q).astype(float) @ self.greatest)[:, None]
        return up @ low.T + down @ high.T - rounding, up @ high.T + down @ low.T + rounding

    def best(self, q: np.ndarray, k: int, step: int = 64) -> list[np.ndarray]:
        """For each query all rows that score at least as much as its ``k``-th best."""
        result = []
        for start in range(0, len(q), step):
            for query, low, high in zip(q[start:start + step], *self.bounds(q[start:start + step])):
                least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                rows = np.flatnonzero(high >= least)
                rows = rows[np.argsort(-high[rows], kind="stable")]
                scores, kth = np.zeros(0, np.int64), -np.inf
                # Exact vectors are read in the order of their bounds, until no other row can reach the k-th score.
                while len(scores) < len(rows) and high[rows[len(scores)]] >= kth:
                    scores = np.append(scores, self.x[rows[len(scores):len(scores) + 4 * k]] @ query)
                    kth = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
                result.append(rows[:len(scores)][scores >= kth])
        return result


def top_by_product(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, bits: int = 5,
                   key: str = "vec_id", vector: str = "embedding", row_block: int = ROW_BLOCK) -> DataFrame:
    """Exact highest inner products of vectors quantised to ``floor(scale * x)``:
    (``query_id``, ``rank``, ``vec_id``, ``score`` long). Scores must fit a long.

    Vectors that are NULL, empty or hold a NULL or non-finite component take no part;
    copies, few rows and an empty table are treated as in ``nearest_by_cosine``."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = vectors.where(finite(F.col(vector))).select(F.col(key).alias("vec_id"), whole.alias("vector"))
    return search_blocks(usable, is_query, k, lambda x: ApproximationFile(x, bits).best,
                         lambda x, q: (x @ q).tolist(), "long", row_block)
