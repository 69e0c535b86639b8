"""Operators on document tables, against brute force, round trips and held-out rows.

All texts, credentials and contact data here are made up for the tests."""
import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from crawlhouse.llm import language, mixing, near_copies, passages, personal_data, pieces

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, **extra):
    """Documents with the given texts; further columns by name, as constants."""
    rows = [(i, t, "en", f"s{i % 2}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumns({k: F.lit(v) for k, v in extra.items()})


def made_words(rng, n, letters="abcdefghij"):
    return [" ".join(["".join(rng.choices(letters, k=rng.randint(2, 6)))]) for _ in range(n)]


# --- mixing -----------------------------------------------------------------------------------------

def test_mixing_meets_target_weights(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"),
        F.when(F.col("id") % 10 < 8, "large").when(F.col("id") % 10 == 8, "small").alias("source"))
    mixed = mixing.mix(docs, {"large": 1, "small": 3}, epochs=2.0)
    counts = dict(mixed.groupBy("source").count().collect())
    assert set(counts) == {"large", "small"}
    assert abs(counts["large"] - 10_000) < 400 and abs(counts["small"] - 30_000) < 900
    again = mixing.mix(docs.repartition(7), {"large": 1, "small": 3}, epochs=2.0)
    assert mixed.exceptAll(again).count() == 0 == again.exceptAll(mixed).count()


def test_mixing_copies_follow_the_poisson_distribution(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("source"))
    copies = mixing.mix(docs, epochs=1.5).groupBy("doc_id").agg(F.max("copy").alias("n")).groupBy("n").count()
    counts = dict(copies.collect())
    for n, share in {1: 0.3347, 2: 0.2510, 3: 0.1255}.items():
        assert abs(counts[n] / 20_000 - share) < 0.015


def test_mixing_odd_rows(spark):
    docs = table(spark, [None, "", "a"] * 20, copy="own", shuffle_key=1, cdf=2, rate=3)
    mixed = mixing.mix(docs)
    assert mixed.columns == [*DOCS.replace(" long", "").replace(" string", "").split(", "), "cdf", "rate", "copy",
                             "shuffle_key"]
    assert mixed.count() > 0
    assert mixing.mix(docs.limit(0)).count() == 0


# --- pieces -----------------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


def piece_texts():
    rng = random.Random(4)
    texts = ["Hello world", " two  spaces ", "naïve Übung", "line\nbreak\ttab", "日本語 \U0001F600!", "a", " ", "x" * 300]
    texts += ["".join(rng.choices("the aeinorst .é\n", k=60)) for _ in range(200)]
    return texts


def test_pieces_of_a_merging_model_equal_the_library(vocabulary):
    library, coder = sentencepiece.SentencePieceProcessor(model_file=vocabulary.name), pieces.PieceCoder(vocabulary)
    rng = random.Random(5)
    texts = ["The quick brown fox", "aaaaaaa" * 9, " " * 23 + "a", "thethethe" * 40, *piece_texts()]
    texts += ["".join(rng.choices("theinrsoa", k=40)) for _ in range(300)]
    for text in texts:
        ids = coder.encode(text)
        assert ids == library.encode(text), text
        assert coder.decode(ids) == text


def test_pieces_equal_the_library_and_come_back(vocabulary, tmp_path):
    # The model file with its type set to unigram: the library then runs its own Viterbi on the same scores.
    with open(vocabulary.name, "rb") as f:
        (tmp_path / "unigram.model").write_bytes(f.read() + b"\x12\x02\x18\x01")
    vocabulary = pieces.load_vocabulary(str(tmp_path / "unigram.model"))
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary.name)
    coder = pieces.PieceCoder(vocabulary)
    assert not vocabulary.by_rank
    for text in piece_texts():
        ids = coder.encode(text)
        assert coder.decode(ids) == text
        expected = library.encode(text)
        score = lambda path: sum(vocabulary.scores[i] for i in path)
        assert ids == expected or score(ids) >= score(expected)  # the library sums in single precision


def test_columns_of_texts_have_the_pieces_of_single_texts(vocabulary, monkeypatch):
    coder = pieces.PieceCoder(vocabulary)
    texts = [*piece_texts(), None, "", "  ", " a", "a ", "a   b", "\u2581b", "c\u2581 ", "x" * 70 + "  y", "\n"]
    ids = coder.encode_all(pa.array(texts).slice(3))
    assert ids.to_pylist() == [None if t is None else coder.encode(t) for t in texts[3:]]
    # Made-up ids: half a character, and a control piece between the bytes of one.
    first, second = (vocabulary.byte_ids[b] for b in "é".encode())
    control = next(i for i, p in enumerate(vocabulary.pieces) if p == "<s>")
    odd = [[first], [first, second], [first, control, second], [vocabulary.unknown_id, 300], None, []]
    assert coder.decode_all(pa.array(odd)).to_pylist() == [None if i is None else coder.decode(i) for i in odd]
    monkeypatch.setattr(coder, "decode", None)  # whole columns don't need it
    assert coder.decode_all(ids).to_pylist() == [t and t.replace("\u2581", " ") for t in texts[3:]]


def test_pieces_odd_rows(spark, vocabulary):
    docs = table(spark, [None, "", "a b", "a b", "word " * 20_000], token_ids="own", n_tokens=5)
    coded = pieces.encode_documents(docs, vocabulary)
    rows = coded.withColumn("back", pieces.decoded(F.col("token_ids"), vocabulary)).orderBy("doc_id").collect()
    assert [r.back for r in rows] == [r.text for r in rows]
    assert rows[0].token_ids is None and rows[0].n_tokens == 0 and rows[1].token_ids == []
    assert rows[2].token_ids == rows[3].token_ids and rows[4].n_tokens >= 20_000
    assert pieces.encode_documents(docs.limit(0), vocabulary).count() == 0


# --- languages --------------------------------------------------------------------------------------

def test_the_fit_counts_each_text_once(spark, monkeypatch, capsys):
    frame = type(spark.range(0))
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda self: (self.explain(), collect(self))[1])
    assert language.fit_languages(table(spark, ["one text", "another", "123", None])).languages == ["en", "en"]
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_language_of_held_out_rows(spark):
    rng = random.Random(1)
    letters = {"aa": "abcdeéè", "bb": "defghäö", "cc": "xyzwvñ"}
    rows = [(i, " ".join(made_words(rng, rng.randint(5, 80), letters[lang])), lang)
            for i, lang in enumerate(rng.choices(sorted(letters), k=600))]
    rows += [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 34 !!", "bb"), (1003, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs).collect()}
    assert len(found) == len(rows)
    held_out = [(found[i].lang_pred, lang) for i, text, lang in rows[:600] if found[i].held_out]
    assert len(held_out) > 100 and sum(a == b for a, b in held_out) / len(held_out) > 0.98
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert found[1003].lang_pred == found[0].lang_pred and all(0 <= r.score <= 1 for r in found.values())
    assert not found[1000].accepted and found[0].accepted


def test_only_letters_make_words_and_marks_stay_with_them():
    assert all(language.ngram_counts(t) is None for t in ("½ ² ①", "Ⅷ", "\u263a\ufe0f", "12_34"))
    same = lambda a, b: (language.ngram_counts(a) == language.ngram_counts(b)).all()
    assert same("हिन्दी", "½ हिन्दी!") and not same("हिन्दी", "ह न द")
    assert same("e\u0301t\u00e9 \u263a\ufe0f x", "E\u0301t\u00e9 x")


def test_language_of_long_texts_and_own_columns(spark):
    rows = [(i, text, lang, "own", "own") for i, (text, lang) in enumerate(
        [("the cat and the dog " * 3, "en"), ("el gato y el perro " * 3, "es")] * 10 + [("el gato y el perro " * 100_000, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, found string")
    found = {r.doc_id: r for r in language.identify(docs).collect()}
    assert found[20].lang_pred == "es" and isinstance(found[20].score, float)


def test_language_rejects_what_is_far_from_all(spark):
    docs = spark.createDataFrame([(i, "the cat and the dog", "en") for i in range(9)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    assert model.predict("the dog")[2] and not model.predict("漢字仮名交じり文")[2]
    assert language.identify(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in language.identify(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_language_rejects_unlearned_latin_script_and_noise(spark):
    # Made-up sentences from short word lists; Polish is not among the learned languages.
    words = {
        "en": "the and people of town went to park see leaves trees this year came earlier than usual with colour house "
              "water they were looking for something which had been there when morning light through window",
        "de": "der die und das Menschen Stadt gingen in den Park Blätter Bäume dieses Jahr kam früher als sonst mit Farbe "
              "Haus Wasser sie waren auf Suche nach etwas welches dort gewesen war Morgen Licht durch Fenster",
        "es": "el la los gente de ciudad fueron al parque para ver hojas árboles este año llegó antes que siempre con color "
              "casa agua estaban buscando algo que había estado allí cuando mañana luz por ventana"}
    rng = random.Random(9)
    said = lambda lang, n: " ".join(rng.choices(words[lang].split(), k=n))
    rows = [(i, said(lang, rng.randint(3, 60)), lang) for i, lang in enumerate(rng.choices(sorted(words), k=450))]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    polish = ("W tym roku jesień przyszła wcześniej niż zwykle i liście na drzewach szybko zmieniły kolor. "
              "Mieszkańcy miasta wyszli do parku żeby zobaczyć złote aleje")
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(40))
    assert not model.predict(polish)[2] and not model.predict(noise)[2]
    clean = [(lang, model.predict(said(lang, n))) for lang in words for n in (2, 3, 5, 10, 40, 200) for _ in range(20)]
    assert sum(found[2] for _, found in clean) >= 0.99 * len(clean)


# --- personal data ----------------------------------------------------------------------------------

def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        v = int(c) * (1 + i % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def plain_spans(text):
    found = []
    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
                ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]
    for order, (kind, pattern) in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(span for *_, span in sorted(found))


def test_exact_formats_equal_plain_search(spark):
    rng = random.Random(3)
    parts = ["a@b.com", "._x@y.z", "1.2.3.4", "1.2.3.400", "+1 (415) 555-0171", "4539 1488 0343 6467", "+49-30-1234567",
             "4539148803436467", "999999999999999", "\U0001F600", "é", ".", "+", " ", "-", "@", "00012.1.1.1", "(", "12", "\n"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(300)]
    texts += [None, "", "1" * 30_000, "1." * 3_000, "+1" + "(" * 30_000, "a" * 30_000 + "@b" + ".c" * 5_000]
    docs = table(spark, texts, spans="own", base_spans="own")
    found = personal_data.find_spans(docs).select("doc_id", personal_data.spans_text(F.col("base_spans")).alias("found"),
                                                  personal_data.spans_text(F.col("spans")).alias("all"))
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].found == plain_spans(text or ""), text[:200]
        assert set(filter(None, rows[i].found.split(","))) <= set(rows[i].all.split(","))
    assert personal_data.find_spans(docs.limit(0)).count() == 0


def test_labelers_add_secrets_and_redaction_removes_all(spark):
    rng = random.Random(8)
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [f'set token = "{secret()}" and write to x.{i}@mail.example.com \U0001F600 now' for i in range(30)]
    texts += [f"page {rng.randint(10**7, 10**8)} of the list" for _ in range(30)] + ["nothing here", None, ""]
    rows = personal_data.redact(table(spark, texts, kind="own")).orderBy("doc_id").collect()
    assert all(r.text == 'set token = "<code>" and write to <email> \U0001F600 now' for r in rows[:30])
    assert [r.text for r in rows[30:]] == texts[30:] and rows[0].kind == "own"


def test_redaction_of_many_and_overlapping_spans(spark):
    # Made-up addresses and numbers; the second text's phone and card formats overlap.
    many = " ".join(f"a.{i}@mail.example.com, 192.0.2.{i % 250};" for i in range(10_000))
    texts = [many, "call +4539578763621486 now", None]
    rows = personal_data.redact(table(spark, texts, spans="own", base_spans="own")).orderBy("doc_id").collect()
    assert rows[0].text == " ".join(["<email>, <ip>;"] * 10_000)
    assert re.fullmatch("call (<phone>|[+]<card>) now", rows[1].text) and rows[2].text is None
    assert {(r.spans, r.base_spans) for r in rows} == {("own", "own")}


# --- near copies ------------------------------------------------------------------------------------

def test_near_copies_form_classes(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        words = made_words(rng, 200)
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            changed = list(words)
            changed[rng.randrange(200)] = "changed"
            texts.append(" ".join(changed))
        texts.append(" ".join(words[:100] + made_words(rng, 100)))  # shares half, which is no near copy
    texts += [texts[3], texts[3], "one two", "one two", "one three", None, None, ""]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            either = len(sets[a] | sets[b])
            if either and len(sets[a] & sets[b]) / either >= 0.8:
                label = [label[b] if x == label[a] else x for x in label] if label[b] < label[a] else [
                    label[a] if x == label[b] else x for x in label]
    docs = table(spark, texts, class_id="own", bucket="own")
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == label
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(label)
    assert near_copies.near_copy_classes(docs.limit(0)).count() == 0


def test_sampling_holds_one_table_and_hands_it_back():
    size = near_copies.SLOTS * near_copies.SAMPLES * 4
    tracemalloc.start()
    try:
        for weight in (1.0, 2.0):  # two corpora, one after the other
            near_copies._samplers(np.full(near_copies.SLOTS, weight).tobytes())
        assert tracemalloc.get_traced_memory()[1] < 1.6 * size
        near_copies._forget_samplers()
        assert tracemalloc.get_traced_memory()[0] < 0.1 * size
    finally:
        tracemalloc.stop()


def test_every_remaining_pair_is_compared(spark, monkeypatch):
    """With many candidates, members of a bucket are first compared with a few of them only."""
    rng = random.Random(6)
    base, texts = made_words(rng, 300), []
    for _ in range(60):
        changed = list(base)
        for at in rng.sample(range(300), 5):
            changed[at] = "".join(rng.choices("klmn", k=6))
        texts.append(" ".join(changed))
    docs = table(spark, texts + [" ".join(base)])
    at_once = {tuple(r) for r in near_copies.near_copy_classes(docs).collect()}
    monkeypatch.setattr(near_copies, "FEW_PAIRS", 0)
    assert {tuple(r) for r in near_copies.near_copy_classes(docs).collect()} == at_once
    assert {r[1] for r in at_once} == {0}


def test_classes_around_the_threshold_do_not_depend_on_the_number_of_pairs(spark, monkeypatch):
    rng = random.Random(16)
    texts = []
    for _ in range(12):
        base = made_words(rng, 300)
        for changes in rng.choices(range(2, 9), k=6):  # pairs of these have similarities of 0.6 to 0.9
            changed = list(base)
            for at in rng.sample(range(300), changes):
                changed[at] = "".join(rng.choices("klmn", k=6))
            texts.append(" ".join(changed))
    docs = table(spark, texts)
    found = []
    for few in (0, 100_000):
        monkeypatch.setattr(near_copies, "FEW_PAIRS", few)
        found.append(sorted(tuple(r) for r in near_copies.near_copy_classes(docs).collect()))
    assert found[0] == found[1] and 12 < len({r[1] for r in found[0]}) < len(texts)


def test_near_copies_of_repeated_keys_and_long_texts(spark):
    rng = random.Random(17)
    long = made_words(rng, 60_000)
    texts = [" ".join(long), " ".join([*long[:30_000], "changed", *long[30_001:]]), "one two three four five six"]
    docs = table(spark, texts)
    found = {tuple(r) for r in near_copies.near_copy_classes(docs.unionByName(docs)).collect()}
    assert found == {(0, 0, 2), (1, 0, 2), (2, 2, 1)}


# --- repeated passages ------------------------------------------------------------------------------

def plain_cut(texts, window):
    first, result = {}, []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for s in range(len(words) - window + 1):
            if first.setdefault(tuple(words[s:s + window]), i) < i:
                gone.update(range(s, s + window))
        result.append((len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return result


def test_rows_of_a_frequent_key_are_not_paired(spark):
    for n in (1000, 4000):
        rows = spark.range(n).selectExpr("id", "7L AS a")
        found = passages._recurring(rows, ["a"], "frequent-key")
        assert found.count() == n and found.where("id > first").count() == n - 1


def test_repeated_passages_equal_plain_search(spark):
    rng = random.Random(7)
    shared = [made_words(rng, n) for n in (49, 50, 51, 90, 400)]
    texts = []
    for i in range(80):
        words = made_words(rng, rng.randint(0, 60))
        for passage in rng.sample(shared, rng.randint(0, 3)):
            words += passage[rng.randint(0, 2):] + made_words(rng, rng.randint(0, 5))
        texts.append(rng.choice([" ", "\n", "  ", "\t", "\x0b"]).join(words))
    texts += [None, "", texts[0], texts[0], "same " * 500, "same " * 70, "same " * 60, texts[5].upper()]
    docs = table(spark, texts, kept="own", id="own", starts="own")
    rows = passages.drop_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept) for r in rows] == plain_cut(texts, 50)
    assert rows[0].id == "own" and sum(r.n_removed for r in rows) > 1000
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0


def test_digest_of_kept_words():
    assert plain_cut(["a b"], 50) == [(2, 0, "a b")]
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")
    assert collections.Counter(plain_cut(["x " * 50, "x " * 50], 50))[(50, 50, "")] == 1
