"""Mix sources to target weights by Poisson replication."""
from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_SOURCES = 10_000


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0,
                 temperature: float = 2.0, source: str = "source") -> DataFrame:
    """Mean number of copies per document of each source, as (``source``, ``rate``).

    The mixed corpus is to hold ``epochs`` times the input's documents, shared out
    by ``weights`` (a source missing there gets no share). Without weights a source
    gets a share proportional to its size to the power ``1 / temperature``, which
    lifts small sources and holds back large ones. A NULL source is a source of its
    own and only takes part when no weights are given."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        share = F.pow(F.col("n"), F.lit(1.0 / temperature))
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("source") == name, F.lit(float(weight))).otherwise(share)
    sizes = sizes.withColumn("share", share)
    total = sizes.agg(F.sum("n").alias("docs"), F.sum("share").alias("shares"))
    return sizes.crossJoin(F.broadcast(total)).select(
        "source", F.when(F.col("shares") > 0, F.lit(float(epochs)) * F.col("docs") * F.col("share")
                         / F.col("shares") / F.col("n")).otherwise(0.0).alias("rate"))


def poisson_cdf(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... for a Poisson ``rate``, far enough to reach 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("cdf"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(rate / k)
        return F.struct(log_p.alias("log_p"),
                        F.array_append(acc["cdf"], F.element_at(acc["cdf"], -1) + F.exp(log_p)).alias("cdf"))

    cdf = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["cdf"])
    return F.when(rate > 0, cdf).otherwise(F.array(F.lit(1.0)))


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0,
        temperature: float = 2.0, seed: int = 17, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Repeat or drop documents so that sources meet their target shares, in random order.

    Each document draws a uniform number from a hash of ``seed`` and its key and
    inverts the Poisson distribution of its source's rate (``source_rates``); that
    many copies are emitted, numbered from 1 in ``copy``. All copies are then dealt
    over the partitions and ordered by a second hash, kept in ``shuffle_key``: the
    files read in turn are a random permutation of the corpus. The same input and
    seed always give the same rows.

    Rows that share a key (or have none) draw the same number. NULL and empty texts
    are rows like any other; an empty table gives an empty one. Columns of the input
    named ``copy`` or ``shuffle_key`` are replaced.

    The join with the rates is broadcast while there are at most 10,000 sources;
    beyond that it shuffles, and adaptive execution splits a dominant source."""
    kept = [c for c in docs.columns if c.lower() not in ("copy", "shuffle_key")]
    rates = source_rates(docs, weights, epochs, temperature, source).select(
        "source", poisson_cdf(F.col("rate")).alias("cdf"))
    if docs.select(source).distinct().limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct(*kept).alias("doc"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"doc.{key}")), 11) / F.lit(float(2**53))
    counted = rows.join(rates, F.col(f"doc.{source}").eqNullSafe(F.col("source"))).select(
        "doc", F.size(F.filter("cdf", lambda p: p < draw)).alias("copies"))
    copies = counted.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), F.col(f"doc.{key}"), F.col("copy"))
    return (copies.withColumn("shuffle_key", order).repartition("shuffle_key").sortWithinPartitions("shuffle_key")
            .select("doc.*", "copy", "shuffle_key"))
