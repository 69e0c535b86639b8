"""SentencePiece encoding and decoding by an automaton-driven search for the path that the model stands for:
the best sum of scores in a unigram model, what merging by rank leaves in a BPE model."""
from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from crawlhouse.llm.words import values

SPACE = "▁"
CACHED_WORDS = 600_000
CACHED_PAIRS = 500_000
#: Longer words are searched by the automaton, one at a time.
LONG_WORD = 64
#: Bytes of texts encoded together, and lists of ids decoded together.
TOGETHER, STEP = 1 << 22, 512
#: Words merged at a time.
MERGED = 4096
UNKNOWN_PENALTY = 10.0


@dataclass
class Vocabulary:
    """Pieces with their scores, and the ids of special pieces. Plain data, as large
    as the model file, so it travels to the executors with the function."""

    pieces: list[str]
    scores: list[float]
    plain: list[bool]
    byte_ids: dict[int, int]
    unknown_id: int
    by_rank: bool = False  # a BPE model, whose scores are the ranks of merges
    name: str = field(default="", compare=False)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file of type unigram or BPE; by default the one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kind = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto()).trainer_spec
    if kind.model_type not in (kind.UNIGRAM, kind.BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    ids = range(model.get_piece_size())
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    return Vocabulary(
        pieces=[model.id_to_piece(i) for i in ids], scores=[model.get_score(i) for i in ids],
        plain=[not s for s in special],
        byte_ids={int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)},
        unknown_id=model.unk_id(), by_rank=kind.model_type == kind.BPE, name=path)


class Merger:
    """Merges the characters of many words at a time by the ranks of a BPE model."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        ids = {p: i for i, p in enumerate(vocabulary.pieces) if vocabulary.plain[i]}
        # A character without a piece has a number beyond the pieces, which no pair holds.
        self.size = len(vocabulary.pieces)
        self.characters = np.arange(self.size, self.size + 0x110000, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.characters[ord(" ")] = self.characters[ord(SPACE)]
        scores, order = np.unique([-vocabulary.scores[i] for i in ids.values()], return_inverse=True)
        self.never = len(scores)
        pairs = sorted((ids[p[:at]] << 32 | ids[p[at:]], rank, i) for (p, i), rank in zip(ids.items(), order.tolist())
                       for at in range(1, len(p)) if p[:at] in ids and p[at:] in ids)
        self.pairs, self.ranks, self.merged = np.array(pairs or [(-1, 0, 0)], np.int64).T.copy()

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of neighbours; rank ``never`` if they form none."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], self.never), self.merged[at]

    def _spelled(self, parts: list[int]) -> list[int]:
        """Ids of a word in which characters without a piece become bytes, or the unknown piece once for neighbours."""
        ids = []
        for part in parts:
            if part < self.size:
                ids.append(part)
            elif self.vocabulary.byte_ids:
                ids += [self.vocabulary.byte_ids[b] for b in chr(part - self.size).encode("utf-8", "replace")]
            elif not ids or ids[-1] != self.vocabulary.unknown_id:
                ids.append(self.vocabulary.unknown_id)
        return ids

    def merge(self, words: pa.Array, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of ``words`` with their piece ids, as matrices of words with equally many pieces."""
        lengths, spelled = pc.utf8_length(words).to_numpy()[rows], {}
        for length in np.unique(lengths).tolist():
            same = rows[lengths == length]
            for left in np.split(same, range(MERGED, len(same), MERGED)):
                letters = np.frombuffer("".join(words.take(pa.array(left)).to_pylist()).encode("utf-32-le"), "<u4")
                parts = self.characters[letters].reshape(-1, length)
                ranks, merged = self._look_up(parts[:, :-1], parts[:, 1:])
                while len(left):
                    # Every word merges its best pair, the first of equals, or is done; so all keep the same number of parts.
                    best = ranks.argmin(axis=1) if parts.shape[1] > 1 else np.zeros(len(left), int)
                    more = ranks[np.arange(len(left)), best] < self.never if parts.shape[1] > 1 else np.zeros(len(left), bool)
                    if not more.all():
                        done, at = parts[~more], left[~more]
                        known = (done < self.size).all(axis=1)
                        yield at[known], done[known]
                        for row, ids in zip(at[~known].tolist(), map(self._spelled, done[~known].tolist())):
                            spelled.setdefault(len(ids), []).append((row, ids))
                        left, parts, ranks, merged, best = (x[more] for x in (left, parts, ranks, merged, best))
                    if not len(left):
                        break
                    row = np.arange(len(left))
                    parts[row, best] = merged[row, best]
                    without = lambda x, at: x[np.arange(x.shape[1]) != at[:, None]].reshape(len(x), -1)
                    parts, ranks, merged = without(parts, best + 1), without(ranks, best), without(merged, best)
                    for at, has in ((best - 1, best > 0), (best, best < parts.shape[1] - 1)):
                        row, at = np.flatnonzero(has), at[has]
                        ranks[row, at], merged[row, at] = self._look_up(parts[row, at], parts[row, at + 1])
        for found in spelled.values():
            at, ids = zip(*found)
            yield np.array(at), np.array(ids)


class PieceCoder:
    """Encodes and decodes single texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        plain = [(p, i) for i, p in enumerate(vocabulary.pieces) if vocabulary.plain[i]]
        for piece, i in plain:
            if not vocabulary.by_rank:
                self.automaton.add_word(piece, (i, len(piece), vocabulary.scores[i]))
            elif len(piece) > 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.unknown_score = min(vocabulary.scores[i] for _, i in plain) - UNKNOWN_PENALTY
        # Where no piece runs from a word into the next one's space mark, the best
        # path of a text is that of its words, each of which is searched once.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _ in plain)
        self.characters = frozenset(p for p, _ in plain if len(p) == 1)
        self.words: dict[str, tuple[int, ...]] = {}
        self.plain_ids = dict(plain)
        self.ranks = {p: vocabulary.scores[i] for p, i in plain}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.merger = Merger(vocabulary) if vocabulary.by_rank and self.by_word else None
        special = [i for i, is_plain in enumerate(vocabulary.plain) if not is_plain]
        self.bytes_of = {i: bytes([b]) for b, i in vocabulary.byte_ids.items()}
        self.special = frozenset(special)
        self.shown = vocabulary.pieces
        unknown, byte = vocabulary.unknown_id, self.bytes_of
        self.spelled = pa.array([" ⁇ ".encode() if i == unknown else byte.get(i, b"") if i in self.special else p.encode()
                                 for i, p in enumerate(self.shown)], pa.binary())
        self.silent = np.array([i in self.special and i != unknown and i not in byte for i in range(len(self.shown))])

    def best_path(self, text: str) -> list[int]:
        """Viterbi over the positions of ``text``. The automaton reports at each
        position every piece that ends there, the longest first; each one relaxes
        the best score of its end. A character without a piece of its own may also
        pass as unknown."""
        n = len(text)
        if self.vocabulary.by_rank:
            return self._merged_path(text)
        if self.characters.issuperset(text):
            return self._known_path(text)
        best = [0.0] + [float("-inf")] * n
        came = [(-1, 0)] * (n + 1)
        single = bytearray(n + 1)
        done = 0
        for last, (piece, length, score) in self.automaton.iter(text):
            end = last + 1
            while done < end - 1:
                done += 1
                self._unknown(done, best, came, single)
            total = best[end - length] + score
            if total > best[end]:
                best[end], came[end] = total, (piece, length)
            if length == 1:
                single[end] = 1
        while done < n:
            done += 1
            self._unknown(done, best, came, single)
        path, at = [], n
        while at > 0:
            piece, length = came[at]
            path.append((piece, at - length))
            at -= length
        return self._spell(path[::-1], text)

    def _known_path(self, text: str) -> list[int]:
        """The same search where every character has a piece, so none can pass as unknown."""
        best = [0.0] + [float("-inf")] * len(text)
        came = [(0, 0)] * len(best)
        for last, step in self.automaton.iter(text):
            total = best[last + 1 - step[1]] + step[2]
            if total > best[last + 1]:
                best[last + 1] = total
                came[last + 1] = step
        path, at = [], len(text)
        while at:
            path.append(came[at][0])
            at -= came[at][1]
        path.reverse()
        return path

    def _merged_path(self, text: str) -> list[int]:
        """What is left of the characters of ``text`` when the neighbours that form the piece
        of the best rank are merged until none do.

        The start of a text is merged as if it stood alone up to each piece's end, and pieces are the
        result exactly if each two neighbours are that of their own text. So one piece only
        can end at a position: the one that stays apart from the piece before it."""
        last, known = ["", *text], self.pairs.get
        for at, piece in self.automaton.iter(text) if len(text) > 1 else ():
            if len(last[at + 1]) == 1:
                before = last[at + 1 - len(piece)]
                apart = known((before, piece))
                if apart or apart is None and self._stay_apart(before, piece):
                    last[at + 1] = piece
        path, at = [], len(text)
        while at:
            path.append(last[at])
            at -= len(last[at])
        path.reverse()
        ids = [self.plain_ids.get(piece, -1) for piece in path]
        if -1 not in ids:
            return ids
        starts = itertools.accumulate(map(len, path), initial=0)
        return self._spell(zip(ids, starts), text)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces ends with these two."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        found = self.pairs[left, right] = self._merged(left + right) == [p for p in (left, right) if p]
        return found

    def _merged(self, text: str) -> list[str]:
        """The characters of a short text, merged by rank; of equal ranks the first."""
        parts, rank, never = list(text), self.ranks.get, float("-inf")
        ranks = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := max(ranks)) > never:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], never)
        return parts

    def _unknown(self, end, best, came, single):
        total = best[end - 1] + self.unknown_score
        if not single[end] and total > best[end]:
            best[end], came[end] = total, (-1, 1)

    def _spell(self, path, text) -> list[int]:
        ids: list[int] = []
        last_unknown = False
        for piece, start in path:
            if piece >= 0:
                ids.append(piece)
            elif self.vocabulary.byte_ids:
                ids.extend(self.vocabulary.byte_ids[b] for b in text[start].encode("utf-8", "replace"))
            elif not last_unknown:
                ids.append(self.vocabulary.unknown_id)
            last_unknown = piece < 0
        return ids

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return self.best_path(text)
        ids: list[int] = []
        known = self.words
        for word in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text):
            path = known.get(word)
            if path is None:
                path = tuple(self.best_path(word))
                if len(word) <= 64:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    known[word] = path
            ids += path
        return ids

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """``encode`` for several texts. With a BPE model, a word that any of them holds is merged once."""
        if self.merger is None:
            return pa.array([None if t is None else self.encode(t) for t in values(texts)], pa.list_(pa.int32()))
        # A word begins with the first of the spaces before it; every text but an empty one has one put before it.
        marked = pc.replace_substring(texts.cast(pa.string()).fill_null(""), SPACE, " ")
        marked = pc.if_else(pc.equal(marked, ""), "", pc.binary_join_element_wise("", marked, " "))
        ends = np.frombuffer(marked.buffers()[1], np.int32, len(marked) + 1)
        data = np.frombuffer(marked.buffers()[2] or b"", np.uint8, ends[-1])
        begins = data == ord(" ")
        begins[1:] &= data[:-1] != ord(" ")
        begins[ends[:-1][ends[1:] > ends[:-1]]] = True
        starts = np.append(np.flatnonzero(begins), len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[np.searchsorted(starts, ends)]), ids.values,
                                        mask=texts.is_null())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Piece ids of different words, each with the spaces before it."""
        long = pc.utf8_length(words).to_numpy() > LONG_WORD
        found = list(self.merger.merge(words, np.flatnonzero(~long)))
        found += [(np.array([i]), np.array([self.best_path(words[i].as_py().replace(" ", SPACE))])) for i in np.flatnonzero(long).tolist()]
        offsets = np.zeros(len(words) + 1, np.int32)
        for rows, ids in found:
            offsets[rows + 1] = ids.shape[1]
        offsets = np.cumsum(offsets, dtype=np.int32)
        flat = np.empty(offsets[-1], np.int32)
        for rows, ids in found:
            flat[offsets[rows][:, None] + np.arange(ids.shape[1])] = ids
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    def forget(self) -> None:
        """Drop what was remembered of earlier texts."""
        self.words.clear()
        self.pairs.clear()
        pa.default_memory_pool().release_unused()

    def decode(self, ids: list[int]) -> str:
        if self.special.isdisjoint(ids):
            text = "".join(map(self.shown.__getitem__, ids))
        else:
            parts, pending = [], b""
            for i in ids:
                if i in self.bytes_of:
                    pending += self.bytes_of[i]
                    continue
                parts.append(pending.decode("utf-8", "replace"))
                pending = b""
                if i == self.vocabulary.unknown_id:
                    parts.append(" ⁇ ")
                elif i not in self.special:
                    parts.append(self.shown[i])
            text = "".join(parts) + pending.decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")

    def decode_all(self, lists: pa.Array) -> pa.Array:
        """``decode`` for several lists of ids, whose pieces are joined as bytes."""
        flat = lists.flatten()
        ends = np.append(0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self.spelled.take(flat), mask=lists.is_null()), b"")
        try:
            # Single bytes next to a piece without text, or that form no character, are left to ``decode``.
            if self.silent[flat.to_numpy()].any():
                raise pa.ArrowInvalid("pieces without text")
            text = pc.replace_substring(joined.cast(pa.string()), SPACE, " ")
        except pa.ArrowInvalid:
            return pa.array([None if i is None else self.decode(i) for i in values(lists)], pa.string())
        return pc.if_else(pc.starts_with(text, " "), pc.utf8_slice_codeunits(text, 1), text)


_coders: dict[str, PieceCoder] = {}


def _coder(vocabulary: Vocabulary) -> PieceCoder:
    """One automaton per Python worker and vocabulary."""
    coder = _coders.get(vocabulary.name)
    if coder is None or coder.vocabulary != vocabulary:
        coder = _coders[vocabulary.name] = PieceCoder(vocabulary)
    return coder


def encoded(text: Column, vocabulary: Vocabulary) -> Column:
    """Piece ids of a text column (``array<int>``); NULL for NULL, empty for ''.

    A space mark is put before the text and stands for every space; other white
    space and characters outside the vocabulary become bytes (or the unknown piece
    if the vocabulary has no bytes)."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(vocabulary)
        total = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        starts = np.unique(total // TOGETHER, return_index=True)[1].tolist()
        coded = [coder.encode_all(texts.slice(a, b - a)) for a, b in zip(starts, [*starts[1:], len(texts)])]
        coder.forget()  # the worker may go on with other work, which needs the memory
        return pa.concat_arrays(coded) if coded else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of a column of piece ids; NULL for NULL. The inverse of ``encoded``, but
    that a literal U+2581 comes back as a space."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        coder = _coder(vocabulary)
        texts = [coder.decode_all(lists.slice(start, STEP)) for start in range(0, len(lists), STEP)]
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens`` (0 for a NULL text) for the whole
    text. Columns of these names are replaced; an empty table stays empty."""
    return docs.withColumn("token_ids", encoded(F.col(text), vocabulary)).withColumn(
        "n_tokens", F.coalesce(F.size("token_ids"), F.lit(0)).cast("long"))
