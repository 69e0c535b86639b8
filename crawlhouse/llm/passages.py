"""Removal of passages that an earlier document already holds.

Every document names short phrases, chosen by content, so that documents which share a
passage name the same ones. Those that several documents name are confirmed as recurring and
compiled into Aho-Corasick automata, in shards of bounded size. Each batch of documents is streamed
through the automata of its phrases; what they locate says which whole windows to compare."""
from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.llm.words import BASES, sequence_hashes, word_hashes, word_spans
from crawlhouse.sources import tables

PHRASE = 10
#: Documents that share automata, and bytes of phrases in each automaton.
BATCH, SHARD = 512, 1 << 20
#: A key with more than this share of all rows is frequent; there can't be more than its inverse.
FREQUENT = 0.001


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of ``width``."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:]) if width > span else x


class Text:
    """Words of a text, joined by single spaces, and their hashes."""

    def __init__(self, text: str | None):
        self.data = b" ".join((text or "").encode("utf-8", "replace").split())
        self.starts, self.ends = word_spans(self.data)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, base: int = BASES[0]) -> np.ndarray:
        return word_hashes(self.data, self.starts, self.ends, base)

    def phrases(self) -> np.ndarray:
        return sequence_hashes(self.hashes(), PHRASE).view(np.int64)


def _automata(phrases: Iterable[bytes]) -> Iterator[ahocorasick.Automaton]:
    """Automata that find all phrases between them."""
    automaton, size = ahocorasick.Automaton(), 0
    for phrase in phrases:
        # A byte is a character here, and the spaces hold a phrase to whole words.
        automaton.add_word(f" {phrase.decode('latin-1')} ", len(phrase))
        size += len(phrase)
        if size >= SHARD:
            automaton.make_automaton()
            yield automaton
            automaton, size = ahocorasick.Automaton(), 0
    if size:
        automaton.make_automaton()
        yield automaton


def _marked(texts: list[Text], recurring: Iterable[bytes], window: int) -> list[np.ndarray]:
    """Starts of the windows of each text that may recur: those whose least phrase the automata locate."""
    located = [np.zeros(len(text) - PHRASE + 1, bool) for text in texts]
    for automaton in _automata(recurring):
        for text, here in zip(texts, located):
            found = [end - length - 1 for end, length in automaton.iter(f" {text.data.decode('latin-1')} ")]
            here[np.searchsorted(text.starts, found)] = True
    width, result = window - PHRASE + 1, []
    for text, here in zip(texts, located):
        order = text.phrases()
        known = np.where(here, order, np.iinfo(np.int64).max)
        result.append(np.flatnonzero(_sliding_least(order, width) == _sliding_least(known, width)))
    return result


def _recurring(rows: DataFrame, on: list[str], name: str) -> DataFrame:
    """``rows`` whose ``on`` stands under several ids, with the ``first`` of these.

    The rows of frequent keys stay where they are and meet these keys by broadcast, 1,000 pairs
    of numbers at most; all others meet theirs in a shuffle."""
    many = rows.count() * FREQUENT
    keys = tables.materialize(
        rows.groupBy(*on).agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
        .where("first < last").drop("last"), session.fresh_dir(rows.sparkSession, name))
    frequent = F.broadcast(keys.where(F.col("n") > many).select(F.xxhash64(*on).alias("key"), "first"))
    marked = rows.withColumn("key", F.xxhash64(*on))
    others = marked.join(frequent, "key", "left_anti").join(keys.where(F.col("n") <= many), on)
    columns = [*rows.columns, "first"]
    return marked.join(frequent, "key").select(columns).unionByName(others.select(columns))


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """(``id``, ``starts``, ``copy``): where the windows of each document start that an earlier one
    holds too, or that the whole text is a copy of an earlier one. ``docs`` has ``id`` and ``text``."""
    spark = docs.sparkSession
    keep = lambda df, name: tables.materialize(df, session.fresh_dir(spark, name))
    docs = docs.where("id IS NOT NULL AND text IS NOT NULL")

    def chosen(batches):
        for batch in batches:
            ids, phrases = [], []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = Text(value.as_py())
                if len(text) >= window:
                    order = text.phrases()
                    values, at = np.unique(order, return_index=True)
                    at = at[np.isin(values, _sliding_least(order, window - PHRASE + 1))]
                    phrases += [text.data[a:b] for a, b in zip(text.starts[at].tolist(), text.ends[at + PHRASE - 1].tolist())]
                    ids.append(np.full(len(at), key))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(phrases, pa.binary())], ["id", "phrase"])

    # A copy of a whole text adds no passage, and all its windows repeat.
    contents = docs.select("id", F.md5("text").alias("content"))
    first = contents.groupBy("content").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = keep(contents.join(first, "content").where("id > first").select("id").distinct(), "passage-copies")
    phrases = keep(docs.mapInArrow(chosen, "id long, phrase binary").join(copies, "id", "left_anti"), "passage-phrases")
    held = _recurring(phrases, ["phrase"], "recurring-phrases").groupBy("id").agg(F.collect_set("phrase").alias("phrases"))

    def located(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                ids, texts, phrases = (c.slice(start, BATCH).to_pylist() for c in batch.columns)
                texts = [Text(t) for t in texts]
                marked = _marked(texts, set().union(*phrases), window)
                hashes = [[sequence_hashes(t.hashes(base), window, base)[at].view(np.int64) for t, at in zip(texts, marked)]
                          for base in BASES]
                columns = [np.repeat(np.array(ids, np.int64), [len(at) for at in marked]),
                           np.concatenate(marked).astype(np.int32), *map(np.concatenate, hashes)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "start", "a", "b"])

    windows = keep(docs.join(held.hint("shuffle_hash"), "id").select("id", "text", "phrases").mapInArrow(
        located, "id long, start int, a long, b long"), "passage-windows")
    repeats = _recurring(windows, ["a", "b"], "recurring-windows").where("id > first").groupBy("id").agg(
        F.collect_set("start").alias("starts"))
    return keep(repeats.withColumn("copy", F.lit(False)).unionByName(copies.select(
        "id", F.array().cast("array<int>").alias("starts"), F.lit(True).alias("copy"))), "passage-repeats")


def drop_repeated_passages(docs: DataFrame, window: int = 50, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``kept`` (the words that stay, joined by single spaces), ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of ``window`` words that also stands in a document with
    a smaller key; runs are judged on the texts as given. Words are what white space parts. Passages that
    recur only within a document stay.

    A NULL or empty text has no words and keeps ''. Rows with the same key must be copies and are
    treated alike; rows without a key keep their text. Columns with these names are replaced; an
    empty table stays empty."""
    repeats = repeated_windows(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), window)
    kind = "struct<kept:string,n_words:bigint,n_removed:bigint>"

    @F.arrow_udf(kind)
    def cut(texts: pa.Array, starts: pa.Array, copies: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for value, at, copy in zip(texts.to_pylist(), starts.to_pylist(), copies.to_pylist()):
            words = (value or "").encode("utf-8", "replace").split()
            total.append(len(words))
            if copy and len(words) >= window:
                words = []
            elif at:
                edges = np.zeros(len(words) + 1, np.int64)
                edges[at] += 1
                np.subtract.at(edges, np.array(at) + window, 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            kept.append(b" ".join(words).decode("utf-8"))
            removed.append(total[-1] - len(words))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            ["kept", "n_words", "n_removed"])

    columns = [c for c in docs.columns if c.lower() not in ("kept", "n_words", "n_removed")]
    rows = docs.select(F.struct(*columns).alias("doc"), F.col(key).cast("long").alias("id"))
    joined = rows.join(repeats.hint("shuffle_hash"), "id", "left")
    return joined.select("doc", cut(F.col(f"doc.{text}"), F.col("starts"), F.col("copy")).alias("cut")).select("doc.*", "cut.*")
