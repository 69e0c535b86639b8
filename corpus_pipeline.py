"""From raw documents to shuffled training tokens, in stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last
return the columns of ``documents``. On a cluster, write each result and read it back
before the next stage, as ``run`` does."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.llm import language, mixing, near_copies, personal_data, pieces
from crawlhouse.sources import tables


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language."""
    model = language.fit_languages(docs)
    return docs.where(language.language_of(F.col("text"), model)["accepted"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    return near_copies.drop_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents to even out the sources, in random order."""
    return mixing.mix(docs).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into piece ids."""
    return pieces.encode_documents(docs, pieces.load_vocabulary()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before has written."""
    docs = tables.scan(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.materialize(stage(spark, docs, sf_dir), session.fresh_dir(spark, f"corpus-{name.replace(' ', '-')}"))
    return docs
