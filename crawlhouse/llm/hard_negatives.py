"""Hard negatives: for a row and each row of its label that is nearest to it, the rows of other labels
that score almost as high.

Rows are stored in the order of a Hilbert curve, so a block of them covers a small box of the space. The
box, least and greatest value per dimension, bounds every score an anchor can have in the block; an anchor
reads only blocks whose bounds meet its windows of wanted scores. Each search moves the stored rows once,
however many anchors there are: anchors stream past a block in small batches."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.llm.blocks import Answer, matrix, stream_past
from crawlhouse.llm.vectors import finite
from crawlhouse.sources import tables

#: Rows of a block are ``2 ** BLOCK_BITS``; one task compares as many boxes at a time.
BLOCK_BITS = 12
LEAST, GREATEST = -(2 ** 63), 2 ** 63 - 1
ASKED = "id long, label long, vector array<long>, low array<long>, high array<long>"


def curve_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places of the rows on a Hilbert curve through ``2 ** bits`` cells per dimension, as sortable bytes."""
    x = cells.T.astype(np.int64)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:  # undo the turns and mirrorings of the curve's parts, from the largest to the smallest
            turned, swap = (axis & bit) != 0, (x[0] ^ axis) & (bit - 1)
            swap[turned] = 0
            x[0] ^= np.where(turned, bit - 1, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        flip[(x[-1] & bit) != 0] ^= bit - 1
    x ^= flip
    planes = np.stack([(x >> b) & 1 for b in range(bits - 1, -1, -1)])
    packed = np.packbits(planes.reshape(-1, x.shape[1]).astype(bool), axis=0)
    return [row.tobytes() for row in packed.T]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows. Floating point is exact, and faster, below 2 ** 53."""
    top = lambda m: float(np.abs(m.astype(float)).max(initial=0))
    if top(a) * top(b) * a.shape[1] < 2 ** 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _stored(rows: DataFrame, name: str) -> DataFrame:
    return tables.materialize(rows, session.fresh_dir(rows.sparkSession, name))


def in_blocks(rows: DataFrame, bits: int = 4) -> DataFrame:
    """Write ``rows`` (``id``, ``vector``, ...) in the order of a Hilbert curve, with the number of their ``block``."""
    top = rows.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0

    @F.pandas_udf("binary")
    def place(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        cells = ((np.stack(vectors) + float(top)) * (2 ** bits / (2 * float(top) + 1))).astype(np.int64)
        return pd.Series(curve_keys(cells, bits))

    ordered = rows.withColumn("place", place("vector")).repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return _stored(ordered.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)).drop("place"),
                   "vector-blocks")


def zone_maps(blocks: DataFrame) -> DataFrame:
    """Least and greatest value per dimension of each block: (``block``, ``least``, ``greatest``). A block that is
    read in several batches has a box for each."""
    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, values = batch.column("block").to_numpy(), matrix(batch.column("vector"))
                order = np.argsort(keys, kind="stable")
                own, starts = np.unique(keys[order], return_index=True)
                sides = (f.reduceat(values[order], starts).tolist() for f in (np.minimum, np.maximum))
                yield pa.RecordBatch.from_arrays([pa.array(own), *(pa.array(s, pa.list_(pa.int64())) for s in sides)],
                                                 ["block", "least", "greatest"])

    return _stored(blocks.select("block", "vector").mapInArrow(boxes, "block long, least array<long>, greatest array<long>"),
                   "zone-maps")


def blocks_to_read(zones: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` rows once per ``block`` whose bounds meet one of their windows ``low[i]`` to ``high[i]``."""
    groups = max(1, -(-zones.count() // 2 ** BLOCK_BITS))

    def prepare(boxes: pa.Table) -> Answer:
        block, least, greatest = (boxes.column(c).combine_chunks() for c in ("block", "least", "greatest"))
        block, least, greatest = block.to_numpy(), matrix(least), matrix(greatest)

        def answer(rows: pa.RecordBatch) -> pa.RecordBatch:
            vectors = matrix(rows.column("vector"))
            up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
            top = products(up, greatest) + products(down, least)
            bottom = products(up, least) + products(down, greatest)
            low, high = matrix(rows.column("low")), matrix(rows.column("high"))
            meets = np.zeros(top.shape, bool)
            for i in range(low.shape[1]):
                meets |= (top >= low[:, i:i + 1]) & (bottom <= high[:, i:i + 1])
            row, box = np.nonzero(meets)
            wanted = np.unique(np.stack([row, block[box]]), axis=1)
            names = ["id", "label", "vector", "low", "high"]
            taken = rows.select(names).take(pa.array(wanted[0]))
            return pa.RecordBatch.from_arrays([*taken.columns, pa.array(wanted[1])], [*names, "block"])

        return answer

    group = F.pmod(F.xxhash64("block"), F.lit(groups))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    return stream_past(zones.withColumn("group", group), asked.withColumn("group", everywhere), "group", prepare,
                       f"{ASKED}, block long").distinct()


def best_in_blocks(blocks: DataFrame, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each window among the blocks that ``asked`` names, of the anchor's own label or of others:
    (``anchor_id``, ``window``, ``id``, ``score``)."""
    def prepare(rows: pa.Table) -> Answer:
        ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        order = np.argsort(ids)
        ids, labels, vectors = ids[order], labels[order], matrix(rows.column("vector").combine_chunks())[order]

        def answer(anchors: pa.RecordBatch) -> pa.RecordBatch:
            anchor = anchors.column("id").to_numpy()
            scores = products(matrix(anchors.column("vector")), vectors)
            fits = ((anchors.column("label").to_numpy()[:, None] == labels) == same_label) & (anchor[:, None] != ids)
            low, high = matrix(anchors.column("low")), matrix(anchors.column("high"))
            found = []
            for i in range(low.shape[1]):
                inside = fits & (scores >= low[:, i:i + 1]) & (scores <= high[:, i:i + 1])
                if len(ids) > k:  # nothing below the k-th best score in this block can matter
                    inside &= scores >= np.partition(np.where(inside, scores, LEAST), -k, axis=1)[:, -k:-k + 1 or None]
                row, near = np.nonzero(inside)
                score = scores[row, near]
                order = np.lexsort((near, -score, row))
                row, near, score = row[order], near[order], score[order]
                kept = np.arange(len(row)) - np.searchsorted(row, row) < k
                found.append((anchor[row[kept]], np.full(kept.sum(), i), ids[near[kept]], score[kept]))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)],
                                              ["anchor_id", "window", "id", "score"])

        return answer

    found = stream_past(blocks.select("block", "id", "label", "vector"), asked, "block", prepare,
                        "anchor_id long, window long, id long, score long")
    return _ranked(found, ["anchor_id", "window"], k)


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         scale: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Hard negatives of each anchor: (``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``).

    Vectors are quantised to ``floor(scale * x)`` and scored by inner product, which must fit a long. Positives are the
    ``positives`` best other rows of the anchor's label; the negatives of each are the ``negatives`` best rows of other
    labels that score ``low`` to ``high`` percent of it. Equal scores go to the smaller id; where fewer rows fit, all are returned.

    Rows with a NULL id or label, or a vector that is NULL, empty or holds a NULL or non-finite component, take no part.
    A repeated id counts once, with its least label and vector. Shorter vectors are filled up with zeros; an
    empty table gives an empty result."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = vectors.where(finite(F.col(vector)) & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("id"),
        F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("asks")).alias("row"))
    rows = usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    blocks = in_blocks(rows.withColumn("vector", filled))
    zones = zone_maps(blocks)
    window = lambda low, high: [F.array(low).alias("low"), F.array(high).alias("high")]
    bound = lambda x: F.lit(x).cast("long")

    # An anchor first reads its own block, where its neighbours are; what it finds there limits the blocks worth reading.
    anchors = blocks.where("asks").select("id", "label", "vector", "block")
    near = _stored(best_in_blocks(blocks, anchors.select("*", *window(bound(LEAST), bound(GREATEST))), positives, True),
                   "near-positives")
    least = near.where(F.col("rank") == positives).select(F.col("anchor_id").alias("id"), F.col("score").alias("least"))
    wider = anchors.withColumnRenamed("block", "own").join(least, "id", "left").select(
        "id", "label", "vector", *window(F.coalesce("least", bound(LEAST)), bound(GREATEST)))
    own = anchors.select("id", "block")
    further = best_in_blocks(blocks, blocks_to_read(zones, wider).join(own, ["id", "block"], "left_anti"), positives, True)
    found = _stored(_ranked(near.drop("rank").unionByName(further.drop("rank")), ["anchor_id"], positives), "positives")

    # Whole numbers n with low * score <= 100 * n <= high * score.
    down = lambda x: F.expr(f"({x} - pmod({x}, 100L)) div 100L")
    windows = found.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(
        F.struct(F.col("rank"), (-down(f"(-{low}L * score)")).alias("low"), down(f"({high}L * score)").alias("high")))).alias("w"))
    # Fewer positives leave windows that nothing meets.
    side = lambda name, empty: F.concat(F.col(f"w.{name}"), F.array_repeat(bound(empty), F.lit(positives) - F.size("w"))).alias(name)
    asked = anchors.select("id", "label", "vector").join(windows, "id").select(
        "id", "label", "vector", side("low", GREATEST), side("high", LEAST))
    hard = best_in_blocks(blocks, blocks_to_read(zones, asked), negatives, False)
    return hard.select("anchor_id", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"),
                       (F.col("window") + 1).alias("window")).join(
        found.select("anchor_id", F.col("rank").alias("window"), F.col("id").alias("positive_id"),
                     F.col("score").alias("positive_score")), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
