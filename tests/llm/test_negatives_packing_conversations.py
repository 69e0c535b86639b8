"""Hard negatives, packing and conversation repair, on rows made up for the tests."""
import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlhouse.llm import conversations, hard_negatives, packing


# --- hard negatives -----------------------------------------------------------------------------------

def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hard_negatives.curve_keys(cells, 3)
    assert len(set(keys)) == 512
    path = cells[np.argsort(np.array([int.from_bytes(k, "big") for k in keys]))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


VECTORS = "vec_id long, embedding array<float>, label int, id string, block string"


def negatives_by_hand(rows):
    rows = [(i, np.floor(np.array(v, float) * 256).astype(int), l) for i, v, l, *_ in rows]
    found = set()
    for anchor, q, label in rows:
        if anchor % 20:
            continue
        scored = sorted((-int(q @ v), i, l) for i, v, l in rows if i != anchor)
        for p, positive in [(-s, i) for s, i, l in scored if l == label][:5]:
            fits = [(i, -s) for s, i, l in scored if l != label and 50 * p <= -100 * s <= 95 * p][:3]
            found |= {(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(fits, 1)}
    return found


def test_hard_negatives_equal_those_found_by_hand(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_BITS", 5)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 12))
    rows = [(i, (centres[i % 6] + rng.standard_normal(12) / 3).astype(np.float32).tolist(), int(rng.integers(4)), "own", "own")
            for i in range(700)]
    rows += [(700 + i, rows[20][1], i % 2, "own", "own") for i in range(60)]  # many copies, and ties
    odd = [(800, None, 1, "", ""), (820, [], 1, "", ""), (840, [None] * 12, 1, "", ""), (860, [float("nan")] * 12, 1, "", ""),
           (880, rows[0][1], None, "", ""), (None, rows[0][1], 1, "", ""), rows[3], rows[40]]
    found = hard_negatives.mine(spark.createDataFrame(rows + odd, VECTORS), F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == negatives_by_hand(rows)


def test_few_and_no_rows_have_no_hard_negatives(spark):
    table = spark.createDataFrame([(0, [1.0], 1, "", ""), (1, [2.0, 1.0], 1, "", ""), (2, [1.2], 2, "", "")], VECTORS)
    assert [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 131072, 78592)]
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives.mine(table.where("label = 1"), F.col("vec_id") == 0).count() == 0


# --- packing ------------------------------------------------------------------------------------------

def test_packed_sequences_hold_all_tokens_in_order(spark):
    texts = ["Hello world", None, "", "naïve  ½ 你好 👍🏽\n\n x" * 40, "a" * 30_000, " \t" * 2_000, "<|endoftext|> it's", "Hello world"]
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)] + [(0, "Hello world", "own", "own")]
    table = spark.createDataFrame(rows, "doc_id long, text string, tokens string, part string").repartition(3)
    pieces = packing.pack(table, packing.load_tokenizer(), length=64).cache()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows}
    total = sum(len(ids[i]) for i, *_ in rows)
    found = pieces.collect()
    for r in found:
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids[r.doc_id][r.start:r.start + r.length] and r.length > 0
    assert sum(r.length for r in found) == total and {r.doc_tokens for r in found if r.doc_id == 4} == {len(ids[4])}
    whole = {r.sequence_id: r for r in packing.sequences(pieces, 64, 7).collect()}
    assert sorted(whole) == list(range(-(-total // 64)))
    assert all(len(r.tokens) == 256 for i, r in whole.items() if i < len(whole) - 1)
    joined = np.concatenate([np.frombuffer(whole[i].tokens, "<u4")[:whole[i].n_tokens] for i in sorted(whole)])
    at = {(r.sequence_id * 64 + r.offset): r for r in found}
    assert sorted(at) == list(np.cumsum([0] + [at[i].length for i in sorted(at)])[:-1]) and len(joined) == total
    assert packing.pack(table.limit(0), packing.load_tokenizer()).count() == 0


def test_last_sequence_is_padded_unless_its_size_is_a_power_of_two(spark):
    piece = lambda n: spark.createDataFrame([(0, 0, n, b"\1\0\0\0" * n)], "sequence_id long, offset long, length long, tokens binary")
    sizes = {n: len(packing.sequences(piece(n), 16).first().tokens) // 4 for n in (1, 3, 8, 15, 16)}
    assert sizes == {1: 1, 3: 16, 8: 8, 15: 16, 16: 16}


def test_other_tokenizers_run_in_their_own_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    assert packing.encoder(packing.load_tokenizer(path))("Hello, World") == library.encode("Hello, World", add_special_tokens=False).ids


# --- conversations ------------------------------------------------------------------------------------

def repair_by_hand(letters):
    """Every state's cheapest (cost, edits), message by message."""
    takes = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(best):
        for _ in range(3):
            for last, (cost, edits) in list(best.items()):
                new = takes[last][-1]
                best[new] = min(best.get(new, (10 ** 9, "")), (cost + 5, edits + "I"))
        return best

    best = inserted({"": (0, "")})
    for letter in letters:
        found = []
        for last, (cost, edits) in best.items():
            found.append((last, (cost + 2, edits + "D")))
            if letter != "x":
                extra = 5 * (letter in "SUA=")
                found += [(letter.lower(), (cost + extra, edits + "K"))] if letter.lower() in takes[last] else []
                found.append((takes[last][-1], (cost + extra + 1, edits + "R")))
        best = {}
        for last, value in found:
            best[last] = min(best.get(last, value), value)
        best = inserted(best)
    return min(best[last] for last in ("", "a") if last in best)


def test_auction_finds_the_cheapest_first_repair():
    rng = random.Random(1)
    lines = ["".join(p) for n in range(4) for p in itertools.product("suaSUA-=x", repeat=n)]
    lines += ["".join(rng.choices("suaSUA-=x", [1, 8, 8, 1, 1, 1, 1, 1, 1], k=rng.randrange(4, 90))) for _ in range(300)]
    for line in lines:
        assert conversations.Auction(line).repair()[:2] == repair_by_hand(line), line


def test_repaired_conversations(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "user", "Because."), (2, 4, "user", " \n"),
        (3, None, None, None), (3, None, "tool", "Ok."), (4, 7, "assistant", "It was cut"), (4, 8, "", "Nobody."),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ] + [(5, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns(
        {c: F.lit("own") for c in ("at", "own", "edit", "m")})
    found = conversations.repair(table)
    report = {r.conv_id: tuple(r)[1:] for r in found.report.collect()}
    assert report[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert report[2] == (2, 1, 1, 0, 3, 5, "KDRD")
    assert report[3] == (0, 1, 0, 0, 1, 4, "DD")
    assert report[4] == (0, 0, 0, 1, 1, 4, "DD")
    assert report[None] == (0, 0, 0, 0, 0, 0, "KK") and report[5] == (0, 0, 0, 0, 0, 0, "K" * 3_000)
    messages = {(r.conv_id, r.place): (r.edit, r.role, r.text) for r in found.messages.collect()}
    assert [messages[2, i] for i in range(4)] == [
        ("K", "user", "Why?"), ("D", None, None), ("R", "assistant", "Because."), ("D", None, None)]
    assert messages[5, 2_999] == ("K", "assistant", "Turn 2999.") and len(messages) == len(rows)
    empty = conversations.repair(table.limit(0))
    assert empty.report.count() == empty.messages.count() == 0


def test_kept_roles_alternate_and_long_conversations_end():
    rng = random.Random(2)
    for line in ["a", "uauS", "uuuaaa", "".join(rng.choices("suaSUA-=x", k=30_000))]:
        cost, edits, roles, messages = conversations.Auction(line).repair()
        kept = roles.replace("-", "").removeprefix("s")
        assert kept == "ua" * (len(kept) // 2) and len(edits) == len(roles) == len(messages)
        assert [m for m in messages if m >= 0] == list(range(len(line)))
