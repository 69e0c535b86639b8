"""The jobs of this package over stored tables: each reads whole tables from a
folder and returns its result."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlhouse.llm import language, mixing, near_copies, packing, pages, passages, personal_data, pieces, urls, vectors
from crawlhouse.sources.tables import scan

DOCUMENTS = "documents"
PAGES = "pages"
EMBEDDINGS = "embeddings"


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with its sources' sizes evened out, in random order."""
    return mixing.mix(scan(spark, root, DOCUMENTS))


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    vocabulary = pieces.load_vocabulary()
    coded = pieces.encode_documents(scan(spark, root, DOCUMENTS, "doc_id", "text"), vocabulary)
    return coded.select("doc_id", "n_tokens", "token_ids",
                        pieces.decoded(F.col("token_ids"), vocabulary).alias("decoded"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document."""
    return language.identify(scan(spark, root, DOCUMENTS, "doc_id", "text", "lang"))


#: Curated decisions on domains and their sections.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return urls.filter_urls(scan(spark, root, PAGES, "page_id", "url"), URL_RULES)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the exact formats, all spans."""
    found = personal_data.find_spans(scan(spark, root, DOCUMENTS, "doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.EXACT),
                        F.sha2(personal_data.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows by cosine of every fiftieth vector."""
    return vectors.nearest_by_cosine(scan(spark, root, EMBEDDINGS, "vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector."""
    return vectors.top_by_product(scan(spark, root, EMBEDDINGS, "vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page."""
    return pages.extract(scan(spark, root, PAGES, "page_id", "url", "html")).select("page_id", "url", "text", "n_chars")


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copies.near_copy_classes(scan(spark, root, DOCUMENTS, "doc_id", "text"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words without the passages of earlier ones: counts and a digest."""
    cut = passages.drop_repeated_passages(scan(spark, root, DOCUMENTS, "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(scan(spark, root, DOCUMENTS, "doc_id", "text"), packing.load_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
