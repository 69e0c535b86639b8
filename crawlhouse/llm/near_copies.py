"""Near copies of documents, by consistent weighted sampling of their word shingles.

A document is the weighted set of its runs of five words: the first, second, fourth, ...
occurrence of a shingle is an element, weighted by how rare it is in the corpus. Two documents are near
copies when the weighted Jaccard similarity of these sets is high."""
from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.llm.words import mixed, sequence_hashes, values, word_hashes, word_spans
from crawlhouse.operators.graph import connected_components
from crawlhouse.sources import tables

#: Document frequencies are counted in so many slots, to which elements are hashed.
SLOTS = 1 << 16
DAMPING = 0.1
#: Two texts of similarity 0.8 share a band with probability 0.998, of 0.5 with 0.28.
BANDS, ROWS = 21, 6
#: Samples of a text: those in bands, and as many again for a sharper estimate of similarity.
SAMPLES = 2 * BANDS * ROWS
#: Members of a bucket that one task compares with as many others.
COMPARED = 2_000
#: Near copies agree in this share of their samples, at any size of the corpus. Of pairs with similarity 0.8, one in 12,000 doesn't.
LIKELY = 0.7
#: So many remaining pairs are joined at once, without looking for short cuts. The result doesn't depend on it.
FEW_PAIRS = 100_000
#: Parts in which the members of a class are counted and told its size.
PARTS = 32


def elements(text: str | None, shingle: int) -> np.ndarray:
    """Sorted 32-bit hashes of a text's shingle occurrences; the upper half is the slot.
    A text with fewer words is a single shingle, one without words has none."""
    data = (text or "").encode("utf-8", "replace")
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, np.uint32)
    shingles = np.sort(sequence_hashes(word_hashes(data, starts, ends), min(shingle, len(starts))))
    first = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    occurrence = np.arange(len(shingles)) - np.repeat(first, np.diff(np.append(first, len(shingles))))
    # Occurrences 1, 2, 4, 8, ... count, so a shingle's weight grows with the logarithm of its number.
    counts = occurrence & (occurrence + 1) == 0
    shingles, occurrence = shingles[counts], occurrence[counts]
    found = mixed(shingles + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return np.sort(found.astype(np.uint32))


def shingle_weights(docs: DataFrame, text: str, shingle: int) -> np.ndarray:
    """Damped inverse document frequency of each slot, counted over all documents.

    The damping keeps large groups together: their own number makes their shingles common, and full
    weights would then let a few changed words outweigh a text that is otherwise the same."""

    def counted(batches):
        total, n = np.zeros(SLOTS + 1, np.int64), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                texts = batch.column(0).slice(start, 256).to_pylist()
                found = np.concatenate([elements(t, shingle) for t in texts])
                total[:SLOTS] += np.bincount(found >> np.uint32(16), minlength=SLOTS)
                n += len(texts)
        total[SLOTS] = n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["slot", "n"])

    rows = docs.select(text).mapInArrow(counted, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SLOTS + 1)
    total[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return (np.log((1 + total[SLOTS]) / (1 + np.minimum(total[:SLOTS], total[SLOTS]))) + 1) ** DAMPING


_drawn: dict[bytes, np.ndarray] = {}


def _samplers(weights: bytes, seed: int = 7) -> np.ndarray:
    """ln a of Ioffe's consistent weighted sampling for each slot and hash. As an element has the
    same weight in all documents, its draws are made once; the least one samples a document.

    They take 66 MB, so a worker holds those of one corpus at most, until ``_forget_samplers``."""
    if weights not in _drawn:
        _drawn.clear()
        rng, logs = np.random.default_rng(seed), np.log(np.frombuffer(weights, np.float64)).astype(np.float32)[:, None]
        drawn = np.empty((len(logs), SAMPLES), np.float32)
        for weight, part in zip(np.split(logs, 16), np.split(drawn, 16)):
            r, c = rng.standard_gamma(2, part.shape, np.float32), rng.standard_gamma(2, part.shape, np.float32)
            beta = rng.random(part.shape, np.float32)
            part[:] = np.log(c) - r * (np.floor(weight / r + beta) - beta) - r
        _drawn[weights] = drawn
    return _drawn[weights]


def _forget_samplers() -> None:
    """Hand back the memory of sampling, which the steps after it need."""
    if _drawn:
        _drawn.clear()
        pa.default_memory_pool().release_unused()


def samples(found: np.ndarray, weights: bytes) -> np.ndarray:
    """The element that each hash samples. Two texts agree in a share of them that is their similarity."""
    draws, best = _samplers(weights), None
    for start in range(0, len(found), 2048):
        part = found[start:start + 2048]
        drawn = draws[part >> np.uint32(16)]
        at = drawn.argmin(axis=0)
        least = drawn[at, np.arange(drawn.shape[1])]
        best = (least, part[at]) if best is None else (
            np.minimum(best[0], least), np.where(least < best[0], part[at], best[1]))
    return best[1]


def band_keys(sampled: np.ndarray) -> np.ndarray:
    """The first samples hashed in bands."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in sampled[:BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = mixed(keys * np.uint64(31) + column + np.uint64(1))
    return keys.view(np.int64)


def _likely_pairs(placed: DataFrame, sampled: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of texts from different classes that share a bucket and agree in most
    samples. Only these leave the tasks, each of which compares two blocks of a bucket."""
    sizes = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / COMPARED).cast("int").alias("blocks"))
    rows = placed.join(sizes, "bucket").join(sampled, "id").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compared(rows: pa.Table) -> pa.Table:
        ids, classes, block = (rows[c].to_numpy() for c in ("id", "component", "block"))
        agree = np.frombuffer(b"".join(rows["samples"].to_pylist()), np.uint8).reshape(len(ids), -1)
        left = np.flatnonzero(block == rows["low"][0].as_py())
        right = np.flatnonzero(block == rows["high"][0].as_py())
        a, b = [ids[:0]], [ids[:0]]
        for part in np.split(left, range(32, len(left), 32)):
            shared = (agree[part][:, None] == agree[right]).sum(2)
            i, j = np.nonzero((shared >= LIKELY * agree.shape[1]) & (classes[part][:, None] != classes[right]))
            a.append(ids[part[i]])
            b.append(ids[right[j]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return rows.select("bucket", "id", "component", "samples", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high")).groupBy("bucket", "low", "high").applyInArrow(
        compared, "a long, b long")


def similarity(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted element arrays."""
    weigh = lambda x: float(weights[x >> np.uint32(16)].sum())
    both = weigh(np.intersect1d(a, b))
    return both / max(weigh(a) + weigh(b) - both, 1e-12)


def _verified(pairs: DataFrame, sets: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose documents agree in most samples and are similar enough."""

    def near(a: dict, b: dict) -> bool:
        agree = np.frombuffer(a["samples"], np.uint8) == np.frombuffer(b["samples"], np.uint8)
        return bool(agree.sum() >= LIKELY * len(agree)) and similarity(
            np.frombuffer(a["elements"], np.uint32), np.frombuffer(b["elements"], np.uint32), weights) >= threshold

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([near(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.bool_())

    of = F.struct("elements", "samples")
    both = pairs.join(sets.select(F.col("id").alias("a"), of.alias("of_a")), "a").join(
        sets.select(F.col("id").alias("b"), of.alias("of_b")), "b")
    return both.where(similar(F.col("of_a"), F.col("of_b"))).select("a", "b")


def near_copy_classes(docs: DataFrame, threshold: float = 0.8, shingle: int = 5, text: str = "text",
                      key: str = "doc_id") -> DataFrame:
    """One row per document: (``key``, ``class_id``, ``class_size``). Documents linked by chains of near copies
    share a class, named after its smallest key.

    1. Equal texts are one text, named after their smallest key.
    2. Texts that share a band of samples are candidates. Each is first compared with one
       member of its bucket, which joins a large group of copies with few comparisons; while that
       leaves clearly fewer pairs from different classes in the buckets, it is repeated with other
       members; then all remaining pairs are compared. No pair is left out for the size of its bucket.
    3. Linked texts are joined to classes.

    NULL texts are copies of nothing, texts without words only of equal texts; rows with the
    same key count as one document; rows without a key are left out. An empty table gives an
    empty result."""
    spark = docs.sparkSession
    keep = lambda df, name: tables.materialize(df, session.fresh_dir(spark, name))
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    weights = shingle_weights(docs, "text", shingle)
    raw = weights.tobytes()

    @F.arrow_udf("struct<bands:array<bigint>,samples:binary>")
    def signature(texts: pa.Array) -> pa.Array:
        found = (elements(t, shingle) for t in values(texts))
        drawn = [samples(f, raw) if len(f) else None for f in found]
        return pa.StructArray.from_arrays(
            [pa.array([None if d is None else band_keys(d) for d in drawn], pa.list_(pa.int64())),
             pa.array([None if d is None else d.astype(np.uint8).tobytes() for d in drawn], pa.binary())],
            ["bands", "samples"])

    @F.arrow_udf("binary")
    def element_sets(texts: pa.Array) -> pa.Array:
        _forget_samplers()  # all texts have been sampled by now
        return pa.array([elements(t, shingle).tobytes() for t in values(texts)], pa.binary())

    signed = keep(docs.select("id", F.coalesce(F.md5("text"), F.concat(F.lit("null "), "id")).alias("content"),
                              signature(F.col("text")).alias("signature")), "near-copy-signatures")
    texts = keep(signed.groupBy("content").agg(F.min("id").alias("text_id"), F.any_value("signature").alias("signature")).select(
        "content", "text_id", "signature.*"), "near-copy-texts")
    slots = texts.where("bands IS NOT NULL").select(F.col("text_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = slots.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    buckets = keep(slots.join(shared, "bucket"), "near-copy-buckets")
    ids = buckets.select("id").distinct()
    sampled = texts.select(F.col("text_id").alias("id"), "samples")
    sets = keep(docs.join(ids, "id", "left_semi").dropDuplicates(["id"]).select(
        "id", element_sets(F.col("text")).alias("elements")).join(sampled, "id"), "near-copy-sets")

    before, classes = float("inf"), ids.withColumn("component", F.col("id"))
    for attempt in itertools.count():
        placed = keep(buckets.join(classes, "id"), "near-copy-placed")
        sizes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(
            ((F.pow(F.sum("n"), 2) - F.sum(F.pow("n", F.lit(2)))) / 2).alias("pairs"))
        open_buckets = sizes.where("pairs > 0")
        left = open_buckets.agg(F.sum("pairs")).first()[0] or 0
        if not left:
            break
        last = left <= FEW_PAIRS or left > before * 0.7
        before = left
        placed = placed.join(open_buckets.select("bucket"), "bucket")
        if last and left > FEW_PAIRS:
            pairs = _likely_pairs(placed, sampled)
        elif last:
            other = placed.select("bucket", F.col("id").alias("b"), F.col("component").alias("other"))
            pairs = placed.withColumnRenamed("id", "a").join(other, "bucket").where("component < other")
        else:
            order = F.col("id") if attempt == 0 else F.xxhash64(F.lit(attempt), "id")
            centre = placed.groupBy("bucket").agg(F.min_by(F.struct("id", "component"), order).alias("centre"))
            pairs = placed.join(centre, "bucket").where("component <> centre.component").select(
                F.col("id").alias("a"), F.col("centre.id").alias("b"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = keep(_verified(pairs, sets, weights, threshold), "near-copy-links")
        links = found.toDF("src", "dst").unionByName(classes.toDF("src", "dst"))
        classes = keep(connected_components(ids, links), "near-copy-classes")
        if last:
            break
    named = texts.select("content", "text_id").join(classes.withColumnRenamed("id", "text_id"), "text_id", "left").select(
        "content", F.coalesce("component", "text_id").alias("class_id"))
    result = signed.select("id", "content").join(named, "content").groupBy("id").agg(F.min("class_id").alias("class_id"))
    # A class may hold a third of all documents, so its members meet its size in parts.
    result = result.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    size = result.groupBy("class_id", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "class_id", "part", F.sum("n").over(Window.partitionBy("class_id")).alias("class_size"))
    return result.join(size, ["class_id", "part"]).select(F.col("id").alias(key), "class_id", "class_size")


def drop_near_copies(docs: DataFrame, threshold: float = 0.8, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest key."""
    others = near_copy_classes(docs, threshold, text=text, key=key).where(F.col(key) != F.col("class_id")).select(key)
    return docs.join(others, key, "left_anti").select(*docs.columns)
