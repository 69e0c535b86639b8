"""Language identification by the nearest of several centroids per language."""
from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlhouse.llm.words import values

UNDETERMINED = "und"
DIMENSIONS = 4096
#: Characters of a labelled text from which excerpts are taken, and their lengths.
EXCERPT = 512
EXCERPTS = (8, 16, 32, 64, 128, 256, 512)
#: A text may be so much farther from its language than all but a few labelled ones of its size.
FEW, ROOM = 0.002, 0.85
#: Share of the labelled texts that are farther from all other languages than a text without a known one.
UNRELATED = 0.25
#: What parts words: anything up to the next letter. Marks that follow a letter belong to its word.
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}][^\p{L}]*")


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed letter pairs and triples of a whole text, in lower case,
    with every run of other characters as one space. None without any letter."""
    words = NOT_LETTERS.sub(" ", f" {(text or '').lower()} ")
    if words == " ":
        return None
    points = np.frombuffer(words.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    pairs = points[:-1] * np.uint64(0x9E3779B1) + points[1:]
    triples = pairs[:-1] * np.uint64(0x85EBCA77) + points[2:]
    grams = np.concatenate([pairs, triples]) * np.uint64(0x9E3779B97F4A7C15)
    return np.bincount((grams >> np.uint64(52)).astype(np.intp), minlength=DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _size(counts: np.ndarray) -> int:
    """Size class of a text: half powers of two of its different letter groups. Repeating a text adds none."""
    return int(2 * np.log2(np.count_nonzero(counts)))


@dataclass
class LanguageModel:
    languages: list[str]   # of each centroid; sorted, so that ties go to the smaller name
    centroids: np.ndarray  # unit vectors
    idf: np.ndarray
    limits: np.ndarray     # least cosine to believe, by size class

    def cosines(self, counts: np.ndarray) -> np.ndarray:
        """Cosine to each centroid."""
        vector = np.log1p(counts) * self.idf
        return self.centroids @ vector / max(float(np.linalg.norm(vector)), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether that is near enough."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, False
        cosines = self.cosines(counts)
        best = int(np.argmax(cosines))
        score = float(min(max(cosines[best], 0.0), 1.0))
        return self.languages[best], score, bool(score >= self.limits[_size(counts)])


def _clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, started from far-apart vectors."""
    start = [0]
    nearest = vectors @ vectors[0]
    while len(start) < min(k, len(vectors)):
        start.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[start[-1]])
    centroids = vectors[start]
    for _ in range(rounds):
        member = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.array([_unit(vectors[member == c].sum(axis=0)) if (member == c).any() else centroids[c]
                              for c in range(len(centroids))])
    return centroids


def _limits(model: LanguageModel, rows: list[tuple[str, np.ndarray, str]], min_cosine: float) -> np.ndarray:
    """The least cosine to believe for each size class, from labelled texts (language, counts, start).

    Short texts are farther from their language than long ones, so each size has its own limit: as
    near as labelled texts are to languages unrelated to theirs, but not nearer than these are to
    their own. A size without labelled texts has the limit of the next smaller one."""
    languages = np.array(model.languages)
    own, other = ([[] for _ in range(_size(np.ones(DIMENSIONS)) + 1)] for _ in range(2))
    for name, whole, start in rows:
        for counts in [whole, *(ngram_counts(start[:n]) for n in EXCERPTS if n < len(start))]:
            if counts is not None:
                cosines, size = model.cosines(counts), _size(counts)
                own[size].append(cosines[languages == name].max())
                other[size].append(cosines[languages != name].max(initial=-1.0))
    limits = np.full(len(own), min_cosine)
    for size, (near, far) in enumerate(zip(own, other)):
        if near:
            limit = ROOM * np.quantile(near, FEW, method="lower")
            if len(set(model.languages)) > 1:
                limit = min(limit, np.quantile(far, UNRELATED))
            limits[size] = max(min_cosine, limit)
        elif size:
            limits[size] = limits[size - 1]
    return limits


def fit_languages(labelled: DataFrame, rows_per_language: int = 800, most_rows: int = 8000, centroids: int = 4,
                  min_cosine: float = 0.05, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  seed: int = 5) -> LanguageModel:
    """Learn centroids from about ``rows_per_language`` whole texts of each language, fewer where
    many languages would make more than ``most_rows`` together.

    The rows are chosen by a hash of ``key`` at a rate per language, so the fit reads
    a bounded number of rows (8 KB each) from a corpus of any size with any number of languages. Rows without a text, a
    letter or a language are left out; without any row the model knows no language
    and predicts ``und``. How near a text must be to its language follows from how near the
    labelled ones of its size are to theirs and to others, and is ``min_cosine`` at least."""
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    rows_per_language = min(rows_per_language, most_rows / max(1, len(sizes)))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) / F.lit(float(2**53))
    chosen = F.lit(False)
    for name, size in sizes.items():
        chosen = chosen | ((F.col(lang) == name) & (draw < F.lit(min(1.0, rows_per_language / size))))

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        rows = (ngram_counts(t) for t in values(texts))
        return pa.array([None if r is None else np.minimum(r, 65535).astype(np.uint16).tobytes() for r in rows],
                        pa.binary())

    rows = labelled.where(chosen).select(lang, counted(F.col(text)).alias("counts"), F.left(text, F.lit(EXCERPT)))
    # Dropped here, as Spark would count each text twice, in two Python workers, to drop them first.
    rows = sorted((r[0], bytes(r[1]), r[2]) for r in rows.collect() if r[1] is not None)
    if not rows:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros(0))
    names = np.array([r[0] for r in rows])
    counts = np.array([np.frombuffer(r[1], np.uint16) for r in rows], np.float32)
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 1
    vectors = _unit(np.log1p(counts) * idf).astype(np.float32)
    languages, found = [], []
    for name in sorted(set(names)):
        own = _clusters(vectors[names == name], centroids)
        languages += [str(name)] * len(own)
        found.append(own)
    model = LanguageModel(languages, np.concatenate(found).astype(np.float64), idf, np.zeros(0))
    model.limits = _limits(model, list(zip(names, counts, (r[2] for r in rows))), min_cosine)
    return model


def language_of(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score, accepted>`` of a text column, from the whole text.

    ``score`` is the cosine to the nearest centroid; ``accepted`` is false when even
    that one is too far away to be believed. A NULL text and one without a letter are
    ``und`` with score 0, not accepted."""
    kind = "struct<lang:string,score:double,accepted:boolean>"

    @F.arrow_udf(kind)
    def predicted(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in values(texts)]
        lang, score, accepted = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
            ["lang", "score", "accepted"])

    return predicted(text)


def held_out(key: Column) -> Column:
    """The third of the documents that no model learns from."""
    return F.crc32(key.cast("string")) % 3 == 1


def identify(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> DataFrame:
    """Learn from the labelled two thirds of ``docs`` and judge every document:
    (``key``, ``held_out``, ``lang_pred``, ``score``, ``accepted``)."""
    out = F.coalesce(held_out(F.col(key)), F.lit(False))
    model = fit_languages(docs.where(~out), text=text, lang=lang, key=key)
    return docs.select(F.col(key), out.alias("held_out"), language_of(F.col(text), model).alias("found")).select(
        key, "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.accepted").alias("accepted"))
