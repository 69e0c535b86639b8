"""Personal data in texts: exact formats, and further spans found by labelers that vote.

Everything that touches rows is a built-in expression. Positions count code points."""
from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The four exact formats, in the order in which they are listed. Their quantifiers
#: don't backtrack, so that long runs of digits or letters cost linear time.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold to have a match at all; a quick look that spares most texts the search.
NEEDED = {"email": "@", "ip": "[0-9][.]", "card": "[0-9]", "phone": "[+]"}
#: What else may be personal: addresses with a written-out at sign, long codes, numbers of seven and more digits.
CANDIDATE = (r"(?<![A-Za-z0-9])(?:[A-Za-z0-9._%+-]{1,64}+\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9.-]++"
             r"|(?=[A-Za-z_-]{0,200}+[0-9])[A-Za-z0-9_-]{20,}+|\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+)")
#: Gazetteer: words that name an identifier when they stand just before it.
IDENTIFIERS = ("token", "secret", "password", "passwd", "key", "phone", "tel", "mobile", "fax", "call", "mail", "card",
               "account", "iban", "ssn", "passport", "licence", "license", "contact")
#: Words just before a number that names a thing rather than a person.
THINGS = ("isbn", "issn", "doi", "page", "pages", "version", "figure", "table", "part", "item", "order", "eur", "usd")
CONTEXT = 32
ORDER = {kind: i for i, kind in enumerate([*EXACT, "address", "code", "number"])}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""


    def value(c: Column, i: Column) -> Column:
        digit = F.coalesce(c.try_cast("int"), F.lit(0))
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, v: a + v) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: (F.length(F.regexp_replace(part, "^0+", "")) <= 3)
                        & (F.right(part, F.lit(3)).try_cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def matches(text: Column, pattern: str, needed: str = "[0-9]|at[)\\]]") -> Column:
    """All leftmost, non-overlapping matches: array of (start, end, value, before).
    A text without a match of ``needed`` isn't searched.

    Spark extracts each match together with the text since the previous one; the
    lengths of these pieces add up to the positions. ``\\G`` holds each piece to the end of
    the one before, so the text after the last match is searched only once."""
    pieces = F.when(text.rlike(needed), F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{pattern})"), F.lit(0))
                    ).otherwise(F.array().cast("array<string>"))
    # Bound to a lambda's variable, the pieces are extracted once.
    return F.get(F.transform(F.array(pieces), lambda found: _located(found, pattern)), 0)


def _located(pieces: Column, pattern: str) -> Column:
    # The running total is kept as text: appending to an array would copy all its spans each time.
    summed = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.lit("").alias("ends")), lambda acc, piece: F.struct(
        (acc["at"] + F.length(piece)).alias("at"),
        F.concat(acc["ends"], (acc["at"] + F.length(piece)).cast("string"), F.lit(",")).alias("ends")),
        lambda acc: acc["ends"])

    def span(pair: Column) -> Column:
        piece, end = pair["piece"], pair["end"].try_cast("int")
        value = F.regexp_extract(piece, f"({pattern})", 0)
        before = F.right(F.left(piece, F.length(piece) - F.length(value)), F.lit(CONTEXT))
        return F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"),
                        before.alias("before"))

    pairs = F.arrays_zip(pieces.alias("piece"), F.split(summed, ",").alias("end"))
    return F.transform(F.filter(pairs, lambda pair: pair["piece"].isNotNull()), span)


def _span(kind: Column, span: Column) -> Column:
    order = F.element_at(F.create_map(*[F.lit(x) for pair in ORDER.items() for x in pair]), kind)
    return F.struct(span["start"].alias("start"), order.alias("kind_order"), span["end"].alias("end"), kind.alias("kind"))


def exact_spans(text: Column) -> Column:
    """Spans of the four exact formats, sorted by start, then kind."""

    def of(kind: str, pattern: str) -> Column:
        valid = F.filter(matches(text, pattern, NEEDED[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: _span(F.lit(kind), m))

    return F.array_sort(F.concat(*[of(*item) for item in EXACT.items()]))


def _candidate_kind(value: Column) -> Column:
    return F.when(value.rlike(r"[(\[]at[)\]]"), "address").when(value.rlike("[A-Za-z]"), "code").otherwise("number")


def votes(candidate: Column) -> Column:
    """One character per labeler: ``y`` personal, ``n`` not, ``-`` no opinion. The labelers are
    a format check, the gazetteer of words before the span, and its surroundings."""
    value, before = candidate["value"], F.lower(candidate["before"])
    digits = _digits(value)
    form = F.when(value.rlike(r"^(\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}"
                              r"|[0-9a-f]{32,}|.*[(\[]at[)\]].*\..*)$"), "y").when(
        value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}|^([0-9])\1+$"), "n").otherwise("-")
    last_words = r"[^a-z]*([a-z]{1,3}[^a-z]+)?$"
    listed = F.when(before.rlike(f"(^|[^a-z])({'|'.join(IDENTIFIERS)}){last_words}"), "y").when(
        before.rlike(f"(^|[^a-z])({'|'.join(THINGS)}){last_words}"), "n").otherwise("-")
    around = F.when(before.rlike(r"[:=]\s*[\"']?$"), "y").when(before.rlike(r"[$€£%#]\s*$"), "n").when(
        (F.length(digits) == F.length(value)) & before.rlike(r"[0-9][\x20,;|]+$"), "n").otherwise("-")
    return F.concat(form, listed, around)


def _features(candidate: Column) -> Column:
    length = F.length(candidate["value"])
    size = F.when(length < 12, "short").when(length < 24, "middle").otherwise("long")
    return F.array(F.concat(F.lit("kind="), _candidate_kind(candidate["value"])), F.concat(F.lit("size="), size),
                   *[F.concat(F.lit(f"vote{i}="), F.substring(votes(candidate), i + 1, 1)) for i in range(3)])


def estimate_reliabilities(counts: dict[str, int], prior: float = 0.3, rounds: int = 50) -> dict[str, float]:
    """Expectation-maximisation over vote patterns: the probability that a span with such
    votes is personal. ``counts`` has at most 27 patterns, however large the corpus.

    Each labeler has a table of how often it says what on personal and on other spans,
    re-estimated from the current probabilities, smoothed towards a labeler that is
    right four times out of five when it has an opinion."""
    expected = {True: {"y": 0.4, "n": 0.1, "-": 0.5}, False: {"y": 0.1, "n": 0.4, "-": 0.5}}
    weight = max(1.0, 0.1 * sum(counts.values()))
    tables = [{side: dict(expected[side]) for side in expected} for _ in range(3)]
    share, belief = prior, {}
    for _ in range(rounds):
        for pattern in counts:
            yes = share * math.prod(t[True][v] for t, v in zip(tables, pattern))
            no = (1 - share) * math.prod(t[False][v] for t, v in zip(tables, pattern))
            belief[pattern] = yes / (yes + no)
        total = {True: sum(n * belief[p] for p, n in counts.items())}
        total[False] = sum(counts.values()) - total[True]
        share = (total[True] + prior * weight) / (sum(counts.values()) + weight)
        for i, table in enumerate(tables):
            for side in table:
                for vote in table[side]:
                    seen = sum(n * (belief[p] if side else 1 - belief[p]) for p, n in counts.items() if p[i] == vote)
                    table[side][vote] = (seen + weight * expected[side][vote]) / (total[side] + weight)
    return belief


def fit_classifier(rows: list[tuple[list[str], str, int]], rounds: int = 300) -> dict[str, float]:
    """Logistic regression on span features, trained on the voters' joint belief.

    ``rows`` are (features, votes, count) of the distinct combinations, at most a few
    hundred. Returns a weight per feature, and one for ``bias``."""
    counts: dict[str, int] = defaultdict(int)
    for _, pattern, n in rows:
        counts[pattern] += n
    belief = estimate_reliabilities(counts)
    total = max(1, sum(n for *_, n in rows))
    weights: dict[str, float] = defaultdict(float)
    for _ in range(rounds):
        step: dict[str, float] = defaultdict(float)
        for features, pattern, n in rows:
            score = weights["bias"] + sum(weights[f] for f in features)
            error = (belief[pattern] - 1 / (1 + math.exp(-score))) * n / total
            for f in ["bias", *features]:
                step[f] += error
        for f, by in step.items():
            weights[f] += 2.0 * by - 0.001 * weights[f]
    return dict(weights)


def learn(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Count how the labelers vote over all texts and fit the span classifier."""
    candidates = docs.select(F.explode(matches(F.col(text), CANDIDATE)).alias("c"))
    counted = candidates.select(_features(F.col("c")).alias("features"), votes(F.col("c")).alias("votes")).groupBy(
        "features", "votes").agg(F.count(F.lit(1)).alias("n"))
    return fit_classifier(sorted((list(r[0]), r[1], r[2]) for r in counted.collect()))


def _accepted(candidate: Column, weights: dict[str, float]) -> Column:
    if not weights:
        return F.lit(False)
    table = F.create_map(*[F.lit(x) for pair in sorted(weights.items()) for x in pair])
    return F.aggregate(_features(candidate), F.lit(float(weights["bias"])),
                       lambda a, f: a + F.coalesce(F.element_at(table, f), F.lit(0.0))) > 0


def _greatest_ends(spans: Column) -> Column:
    """For each of the given spans, the greatest ``end`` among it and those before it."""
    # Kept as text, as in _located.
    summed = F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit("").alias("ends")), lambda acc, s: F.struct(
        F.greatest(acc["end"], s["end"]).alias("end"),
        F.concat(acc["ends"], F.greatest(acc["end"], s["end"]).cast("string"), F.lit(",")).alias("ends")),
        lambda acc: acc["ends"])
    return F.transform(F.split(summed, ","), lambda end: end.try_cast("int"))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` bound to a lambda's variable, so that it is computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _apart(added: Column, base: Column) -> Column:
    """The added spans that overlap no base span.

    Both are put in one order, base spans by their start and added ones by their end: an added span is
    overlapped if a base span before it in this order ends after its start."""

    def event(at: Column, end: Column, span: Column) -> Column:
        return F.struct(at.alias("at"), end.alias("end"), span.alias("span"))

    nothing = F.lit(None).cast("struct<start:int,kind_order:int,end:int,kind:string>")
    events = F.array_sort(F.concat(
        F.transform(added, lambda s: event(s["end"] * 2 - 1, F.lit(0), s)),
        F.transform(base, lambda s: event(s["start"] * 2, s["end"], nothing))))

    def free(events: Column) -> Column:
        pairs = F.arrays_zip(events.alias("event"), _greatest_ends(events).alias("reached"))
        return F.transform(F.filter(pairs, lambda p: p["event"]["span"].isNotNull() & (p["reached"] <= p["event"]["span"]["start"])),
                           lambda p: p["event"]["span"])

    return F.when(F.size(added) > 0, _bound(events, free)).otherwise(added)


def _spans(body: Column, weights: dict[str, float]) -> Column:
    """``struct<base, all>`` of a text: the exact formats, and these with what the classifier adds beside them."""
    added = F.transform(F.filter(matches(body, CANDIDATE), lambda c: _accepted(c, weights)),
                        lambda c: _span(_candidate_kind(c["value"]), c))
    return _bound(exact_spans(body), lambda base: F.struct(
        base.alias("base"), F.array_sort(F.concat(base, _bound(added, lambda a: _apart(a, base)))).alias("all")))


def find_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` (the exact formats) and ``spans`` (these and what the span
    classifier adds beside them), arrays of (start, kind_order, end, kind) by start.

    A NULL or empty text has empty arrays. Repeated rows are judged alike; columns of
    the input with these names are replaced; an empty table stays empty."""
    found = _spans(F.coalesce(F.col(text), F.lit("")), learn(docs, text))
    rows = docs.select(F.struct(*[c for c in docs.columns if c.lower() not in ("base_spans", "spans")]).alias("doc"),
                       found.alias("found"))
    return rows.select("doc.*", F.col("found.base").alias("base_spans"), F.col("found.all").alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` replaced by its kind; of overlapping ones the first counts, stretched
    to the end of the last."""
    wide = F.encode(text, "UTF-32")
    cut = lambda data, start, end: F.decode(F.substring(data, start * 4 + 1, (end - start) * 4), "UTF-32")

    def replaced(found: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            before = F.when(i == 0, F.lit(0)).otherwise(F.get(found["ends"], i - 1))
            return F.when(s["start"] >= before, F.concat(cut(found["wide"], before, s["start"]), F.lit("<"), s["kind"], F.lit(">")))

        last = F.get(found["ends"], F.size(found["spans"]) - 1)
        return F.concat(F.array_join(F.transform(found["spans"], piece), ""),
                        cut(found["wide"], last, F.octet_length(found["wide"]) / 4))

    found = F.struct(spans.alias("spans"), _greatest_ends(spans).alias("ends"), wide.alias("wide"))
    return F.when(F.size(spans) > 0, _bound(found, replaced)).otherwise(text)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each found span of ``text`` replaced by its kind, as in ``<email>``; of
    overlapping spans the first one counts, stretched to the end of the last. All other columns stay,
    whatever their names; a NULL text stays NULL, and an empty table empty.

    The text is cut in its four-byte encoding, where a position is found at once."""
    found = _spans(F.coalesce(F.col(text), F.lit("")), learn(docs, text))["all"]
    rows = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("spans"))
    clean = _redacted(F.col(f"doc.{text}"), F.col("spans"))
    return rows.select(*[(clean if c == text else F.col(f"doc.{c}")).alias(c) for c in docs.columns])
