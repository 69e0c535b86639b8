"""Creator categories learned from captions and hashtags.

A multinomial naive Bayes model written as Spark aggregations: a creator's
document is the bag of caption words and hashtags of its videos' latest
snapshots, kept as (creator, token, count) rows, so no creator's text is ever
gathered in one place. Training sums counts per (category, token); scoring joins
creator tokens with the (category, token) pairs seen in training and adds them up per
(creator, category).
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlhouse.operators.snapshots import latest, snapshots
from crawlhouse.plans.warehouse import current_labels
from crawlhouse.sources import tables

WORD = r"[\p{L}\p{N}_]+"
SMOOTHING = 1.0


def creator_tokens(snap: DataFrame) -> DataFrame:
    """(authorID, token, n): caption words (lower case) and hashtags (prefixed
    '#', lower case) over each video's latest snapshot, under its author."""
    per_video = latest(snap, ["videoID"], ["authorID", "text", "hashtagNames"]).where(F.col("authorID").isNotNull())
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), 0)
    tags = F.transform(F.filter("hashtagNames", lambda x: x.isNotNull() & (x != "")), lambda x: F.concat(F.lit("#"), F.lower(x)))
    toks = per_video.select("authorID", F.explode(F.concat(words, F.coalesce(tags, F.array().cast("array<string>")))).alias("token"))
    return toks.groupBy("authorID", "token").agg(F.count(F.lit(1)).alias("n"))


def train(tokens: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the model on labelled creators. ``labels`` has (authorID, category).
    Returns the pairs seen in training as (token, category, gain), by which a token is likelier
    than one that its category never showed, and (category, logprior, unseen), ``unseen``
    being the log-likelihood of such a token."""
    lab = tokens.join(labels, "authorID")
    counts = lab.groupBy("category", "token").agg(F.sum("n").alias("c"))
    totals = counts.groupBy("category").agg(F.sum("c").alias("total"))
    vocab = counts.select("token").distinct()
    v = vocab.agg(F.count(F.lit(1)).alias("V"))
    docs = labels.join(tokens.select("authorID").distinct(), "authorID").groupBy("category").agg(
        F.count(F.lit(1)).alias("docs"))
    gains = counts.select("token", "category", F.log((F.col("c") + SMOOTHING) / SMOOTHING).alias("gain"))
    all_docs = docs.agg(F.sum("docs").alias("_all"))
    priors = docs.join(totals, "category").crossJoin(v).crossJoin(all_docs).select(
        "category", F.log(F.col("docs") / F.col("_all")).alias("logprior"),
        F.log(SMOOTHING / (F.col("total") + SMOOTHING * F.col("V"))).alias("unseen"))
    return gains, priors


def predict(tokens: DataFrame, gains: DataFrame, priors: DataFrame) -> DataFrame:
    """(authorID, category, confidence) for every creator in ``tokens``: the most
    likely category and its posterior probability. Tokens that training never met don't count."""
    scored = tokens.join(gains, "token").groupBy("authorID", "category").agg(
        F.sum(F.col("n") * F.col("gain")).alias("_gain"))
    known = gains.select("token", F.lit(True).alias("_known")).distinct()
    authors = tokens.join(known, "token", "left").groupBy("authorID").agg(
        F.sum(F.when(F.col("_known"), F.col("n")).otherwise(0)).alias("_tokens"))
    full = authors.crossJoin(priors).join(scored, ["authorID", "category"], "left").select(
        "authorID", "category", (F.col("logprior") + F.col("_tokens") * F.col("unseen")
                                 + F.coalesce("_gain", F.lit(0.0))).alias("score"))
    best = full.groupBy("authorID").agg(
        F.max("score").alias("_max"), F.max_by("category", F.struct("score", F.col("category"))).alias("category"))
    norm = full.join(best.select("authorID", "_max"), "authorID").groupBy("authorID").agg(
        F.sum(F.exp(F.col("score") - F.col("_max"))).alias("_z"))
    return best.join(norm, "authorID").select("authorID", "category", (1.0 / F.col("_z")).alias("confidence"))


def category_predictions(snap: DataFrame, categories: DataFrame) -> DataFrame:
    """Train on all labelled creators; predict every unlabelled crawled creator."""
    tokens = creator_tokens(snap)
    labels = current_labels(categories).select(F.col("author_id").alias("authorID"), "category")
    gains, priors = train(tokens, labels)
    crawled = snap.where(F.col("authorID").isNotNull()).select("authorID").distinct()
    unlabelled = crawled.join(labels, "authorID", "left_anti")
    todo = tokens.join(unlabelled, "authorID", "left_semi")
    pred = predict(todo, gains, priors)
    # creators without any token fall back to the prior
    top_prior = priors.orderBy(F.col("logprior").desc(), "category").limit(1).select(
        F.col("category").alias("_pc"), F.exp("logprior").alias("_pp"))
    missing = unlabelled.join(pred.select("authorID"), "authorID", "left_anti").crossJoin(F.broadcast(top_prior)).select(
        "authorID", F.col("_pc").alias("category"), F.col("_pp").alias("confidence"))
    return pred.unionByName(missing)


def holdout_accuracy(snap: DataFrame, categories: DataFrame) -> DataFrame:
    """Train on labelled creators with odd authorID, score those with even
    authorID: (train_creators, test_creators, accuracy)."""
    tokens = creator_tokens(snap)
    labels = current_labels(categories).select(F.col("author_id").alias("authorID"), "category")
    labels = labels.join(tokens.select("authorID").distinct(), "authorID")
    odd = labels.where(F.col("authorID") % 2 == 1)
    even = labels.where(F.col("authorID") % 2 == 0)
    gains, priors = train(tokens, odd)
    pred = predict(tokens.join(even.select("authorID"), "authorID", "left_semi"), gains, priors)
    scored = even.join(pred.select("authorID", F.col("category").alias("_pred")), "authorID", "left")
    acc = scored.agg(F.avg((F.col("_pred") == F.col("category")).cast("double")).alias("accuracy"),
                     F.count(F.lit(1)).alias("test_creators"))
    return acc.crossJoin(odd.agg(F.count(F.lit(1)).alias("train_creators"))).select(
        "train_creators", "test_creators", "accuracy")


def _inputs(spark, root):
    snap = snapshots(tables.scan(spark, root, tables.CRAWL_STAGING), ["authorID", "text", "hashtagNames"])
    return snap, tables.scan(spark, root, tables.AUTHOR_CATEGORIES)


def author_category_model_job(spark: SparkSession, root: str) -> DataFrame:
    return category_predictions(*_inputs(spark, root))


def author_category_holdout_job(spark: SparkSession, root: str) -> DataFrame:
    return holdout_accuracy(*_inputs(spark, root))
