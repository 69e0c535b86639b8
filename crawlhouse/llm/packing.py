"""Packing: all documents' tokens in one long row, cut into sequences of equal length.

A first pass tokenises every document and counts the tokens before it in its task; sums over the tasks' totals
then tell where each document starts in the whole row. The second pass cuts documents at the multiples
of the sequence length. Only the last sequence can be short."""
from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlhouse import session
from crawlhouse.sources import tables

#: Split pattern of byte-level tokenizers that name none.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens after which a task hands on an Arrow batch.
TOKEN_STEP = 4_000_000
_encoders: dict[int, Callable[[str], list[int]]] = {}


def load_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file (JSON), a few megabytes that travel with the tasks; by default the
    byte-level one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _bytes_of_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def encoder(tokenizer: str) -> Callable[[str], list[int]]:
    """Text to ids, without added special tokens; strings of special tokens in a text get their ids.

    Plain byte-level BPE vocabularies run in tiktoken, which gives the same ids in a third of the time."""
    file = json.loads(tokenizer)
    model, split = file["model"], file.get("pre_tokenizer") or {}
    ids = model.get("vocab", {})
    merged = [ids.get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in model.get("merges", [])]
    if (model.get("type") == "BPE" and not file.get("normalizer") and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not model.get("ignore_merges") and merged == sorted(merged)
            and len(merged) + 256 == len(ids)):
        letters = _bytes_of_letters()
        special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        plain = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens=special, mergeable_ranks={
            bytes(letters[c] for c in token): i for token, i in ids.items() if token not in special})
        return lambda text: plain.encode(text, allowed_special="all")
    general = Tokenizer.from_str(tokenizer)
    return lambda text: general.encode(text, add_special_tokens=False).ids


def tokenise(documents: DataFrame, tokenizer: str, end: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids and a final ``end``: (``doc_id``, ``tokens``, ``doc_tokens``, ``part``, ``before``).

    ``tokens`` are little-endian unsigned 32-bit numbers; ``before`` counts the tokens of earlier documents in the same
    task, ``part``. Written once, as a task that runs again may meet its rows in another order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = _encoders.get(hash(tokenizer)) or _encoders.setdefault(hash(tokenizer), encoder(tokenizer))
        part, before = TaskContext.get().partitionId(), 0

        def packed(rows):
            keys, tokens, counts, starts = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(tokens, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array([part] * len(keys), pa.int64()), pa.array(starts, pa.int64())],
                ["doc_id", "tokens", "doc_tokens", "part", "before"])

        for batch in batches:
            rows, size = [], 0
            for own, body in zip(batch.column(0), batch.column(1)):
                ids = np.array([*code(body.as_py() or ""), end], "<u4")
                rows.append((own.as_py(), ids.tobytes(), len(ids), before))
                before, size = before + len(ids), size + len(ids)
                if size >= TOKEN_STEP:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)

    coded = documents.select(F.col(key).cast("long"), F.col(text)).mapInArrow(
        run, "doc_id long, tokens binary, doc_tokens long, part long, before long")
    return tables.materialize(coded, session.fresh_dir(documents.sparkSession, "packing-tokens"))


def pack(documents: DataFrame, tokenizer: str, length: int = 1024, end: int = 0, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Cut all documents into sequences of ``length`` tokens: a row per piece of a document in a sequence, (``doc_id``,
    ``start``, ``length``, ``tokens``, ``doc_tokens``, ``sequence_id``, ``offset``).

    ``start`` counts the document's tokens before the piece, ``offset`` those of the sequence. A NULL or
    empty text is its ``end`` alone. Rows with equal keys are packed one by one; an empty table gives no pieces."""
    coded = tokenise(documents, tokenizer, end, key, text)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task of the first pass.
    totals = coded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    starts = tables.materialize(totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")),
                                session.fresh_dir(documents.sparkSession, "packing-starts"))
    placed = coded.join(starts, "part").select("doc_id", "tokens", "doc_tokens", (F.col("base") + F.col("before")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
                            ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
        for batch in batches:
            rows, size = [], 0
            for own, tokens, count, at in zip(*(batch.column(i) for i in range(4))):
                own, tokens, count, at = own.as_py(), tokens.as_py(), count.as_py(), at.as_py()
                start = 0
                while start < count:
                    sequence, offset = divmod(at + start, length)
                    size_here = min(length - offset, count - start)
                    rows.append((own, start, size_here, tokens[4 * start:4 * (start + size_here)], count, sequence, offset))
                    start, size = start + size_here, size + size_here
                    if size >= TOKEN_STEP:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return placed.mapInArrow(cut, "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame, length: int = 1024, pad: int = 0) -> DataFrame:
    """Whole sequences from their pieces: (``sequence_id``, ``tokens``, ``n_tokens``), ``n_tokens`` without padding.

    A short sequence is filled up with ``pad``, unless its size is a power of two."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(ordered, F.lit(b""), lambda done, piece: F.concat(done, piece["tokens"]))
    whole = pieces.groupBy("sequence_id").agg(joined.alias("tokens"), F.sum("length").alias("n_tokens"))
    padding = F.when(F.col("n_tokens").bitwiseAND(F.col("n_tokens") - 1) == 0, F.lit(0)).otherwise(F.lit(length) - F.col("n_tokens"))
    filling = F.unhex(F.repeat(F.lit(int(pad).to_bytes(4, "little").hex()), padding.cast("int")))
    return whole.select("sequence_id", F.concat("tokens", filling).alias("tokens"), "n_tokens")
