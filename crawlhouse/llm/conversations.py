"""Repair of damaged conversations: the cheapest edits after which an optional system message is followed
by pairs of a user's and an assistant's message.

Each conversation is a lattice of its messages and the roles that may come next, and its cheapest edits are a
shortest path. An auction finds it: a path grows to the neighbour with the best price and shrinks where no neighbour
keeps its promise, which raises the price of the node it leaves. Settled prices are exact distances, so
the arcs that use them up are those of cheapest repairs."""
from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.sources import tables

#: What came last: nothing, a system, a user's or an assistant's message. A conversation may end in ENDS.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
TAKES = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
WHITE = " \t\n\v\f\r"
#: Messages between two rows of settled prices.
STRIDE = 8


class Auction:
    """Cheapest repairs of one conversation.

    It is given as a letter per message: the initial of its role, ``-`` for any other role, a capital (or ``=``) if it
    is cut off, ``x`` if it must go. Nodes are (message, what came last)."""

    def __init__(self, letters: str):
        self.letters, self.n = letters, len(letters)
        self.price: dict[tuple[int, int], int] = {}
        self.settled: set[tuple[int, int]] = set()
        # No message costs less than this, so these prices promise too little, never too much.
        self.least = [0] * (self.n + 1)
        for i in range(self.n - 1, -1, -1):
            self.least[i] = self.least[i + 1] + (DELETE if letters[i] in "xSUA=" else 0)
        for end in ENDS:
            self.price[self.n, end] = 0
            self.settled.add((self.n, end))
        # Added to the least costs of the STRIDE messages before each settled row.
        self.floors = [0]
        for i in range(self.n, -1, -STRIDE):
            self.floors.append(min(self.settle((i, last)) for last in range(4)) - self.least[i])

    def arcs(self, node: tuple[int, int]) -> list[tuple[str, int, tuple[int, int], str]]:
        """Edits possible at a node, by letter: (edit, cost, next node, role)."""
        i, last = node
        needed = TAKES[last][-1]
        insert = ("I", INSERT, (i, AFTER[needed]), needed)
        if i == self.n:
            return [insert]
        letter, found = self.letters[i], [("D", DELETE, (i + 1, last), ""), insert]
        if letter != "x":
            own, extra = letter.lower(), CUT_OFF if letter in "SUA=" else 0
            if own in TAKES[last]:
                found.append(("K", extra, (i + 1, AFTER[own]), own))
            if own != needed:
                found.append(("R", REROLE + extra, (i + 1, AFTER[needed]), needed))
        return found

    def worth(self, node: tuple[int, int]) -> int:
        i = node[0]
        return self.price.setdefault(node, self.least[i] + self.floors[-(-(self.n - i) // STRIDE)])

    def settle(self, start: tuple[int, int]) -> int:
        """The exact cost from a node to the end."""
        path = [start]
        while path[-1] not in self.settled:
            node = path[-1]
            best, towards = min((cost + self.worth(to), to) for _, cost, to, _ in self.arcs(node))
            if self.worth(node) < best:
                self.price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(towards)
        self.settled.update(path)
        return self.price[start]

    def repair(self) -> tuple[int, str, str, list[int]]:
        """Cost, edits, the roles they leave and the message each is for (-1: none); of several cheapest repairs, the
        one whose edits come first by letter."""
        node = (0, START)
        total, edits, roles, messages = self.settle(node), [], [], []
        while node[0] < self.n or node[1] not in ENDS:
            for edit, cost, to, role in self.arcs(node):
                if cost + self.worth(to) == self.price[node] and cost + self.settle(to) == self.price[node]:
                    break
            edits.append(edit)
            roles.append(role or "-")
            messages.append(-1 if edit == "I" else node[0])
            node = to
        return total, "".join(edits), "".join(roles), messages


@lru_cache(100_000)
def _short_repair(letters: str) -> tuple[int, str, str, list[int]]:
    return Auction(letters).repair()


def repairs(letters: Column) -> Column:
    """Cheapest repairs. Short conversations fall into few patterns, which are remembered."""
    @F.pandas_udf("cost long, edits string, roles string, messages array<int>")
    def solve(lines: pd.Series) -> pd.DataFrame:
        found = [_short_repair(x) if len(x) <= 32 else Auction(x).repair() for x in lines]
        return pd.DataFrame(found, columns=["cost", "edits", "roles", "messages"])

    return solve(letters)


class Repair:
    """Repaired conversations. ``report`` has a row per conversation and ``messages`` one per edit."""

    def __init__(self, report: DataFrame, messages: DataFrame):
        self.report, self.messages = report, messages


def repair(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> Repair:
    """Find the faults of each conversation and its cheapest repair.

    Messages are read by turn, those without one first, equal turns by role and text. The first that holds counts:
    ``blank`` (only white space), ``duplicate`` (role and text occurred earlier), ``truncated`` (doesn't end in
    ``.``, ``!`` or ``?``). Keeping a message is free, giving it the other role costs 1, deleting it 2, inserting an
    empty one 5; keeping a truncated one costs 5 more, and blank and duplicate ones must go.

    ``report``: ``conv_id``, ``gaps`` (turns missing between the first and last), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and ``edits``, a letter per edit: Keep, Rerole,
    Delete, Insert. ``messages``: ``conv_id``, ``place``, ``edit``, ``role`` and ``text`` after the edit (NULL if deleted).

    NULL roles and texts count as one space; an empty role has no place in a conversation. A NULL ``conv_id`` is a conversation of its own.
    An empty table gives empty results. Texts of a conversation may lie in many tasks: only a letter
    and a number per message come together."""
    spark = conversations.sparkSession
    ordered = conversations.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text")).repartitionByRange("conv_id", "turn").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    rows = tables.materialize(ordered.withColumn("at", F.monotonically_increasing_id()), session.fresh_dir(spark, "conversations"))

    # Keys are structs, within which NULLs are equal.
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise(F.lit("-"))
    marked = rows.select(
        "conv_id", "turn", "at", initial.alias("initial"), F.struct(
            "conv_id", "role", F.xxhash64("text").alias("a"), F.xxhash64(F.lit("again"), "text").alias("b"), F.length("text").alias("n")
        ).alias("said"),
        F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1).alias("last"))
    again = marked.groupBy("said").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    faults = marked.join(again, "said", "left").select(
        F.struct("conv_id").alias("own"), "turn", "at", "initial",
        F.when(F.col("last") == "", F.lit("blank")).when(F.col("at") > F.col("first"), F.lit("duplicate"))
        .when(~F.col("last").isin(".", "!", "?"), F.lit("truncated")).alias("fault"))
    letter = F.when(F.col("fault").isin("blank", "duplicate"), F.lit("x")).when(
        F.col("fault") == "truncated", F.translate("initial", "sua-", "SUA=")).otherwise(F.col("initial"))
    count = lambda kind: F.count(F.when(F.col("fault") == kind, 1)).alias(kind)
    lines = faults.groupBy("own").agg(
        F.array_sort(F.collect_list(F.struct("at", letter.alias("letter"), "initial"))).alias("m"),
        F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).cast("long").alias("span"),
        *map(count, ("blank", "duplicate", "truncated")))
    turns = faults.select("own", "turn").distinct().groupBy("own").agg(F.count("turn").alias("turns"))
    joined = lambda name: F.array_join(F.col(f"m.{name}"), "")
    solved = lines.withColumn("repair", repairs(joined("letter"))).withColumn(
        "legal", F.size(F.regexp_extract_all(joined("initial"), F.lit("(?=su|ua|au)"), F.lit(0))))
    split = lambda name: F.split(f"repair.{name}", "").alias(name)
    steps = F.transform(F.arrays_zip(F.col("repair.messages").alias("message"), split("edits"), split("roles")), lambda s: F.struct(
        s["edits"].alias("edit"), s["roles"].alias("initial"), F.when(s["message"] >= 0, F.get("m.at", s["message"])).alias("at")))
    found = tables.materialize(solved.join(turns, "own").select(
        "own.conv_id", (F.col("span") - F.col("turns")).alias("gaps"), "blank", "duplicate", "truncated",
        (F.size("m") - 1 - F.col("legal")).cast("long").alias("illegal"), "repair.cost", "repair.edits", steps.alias("steps")),
        session.fresh_dir(spark, "repairs"))
    edits = found.select("conv_id", F.posexplode("steps").alias("place", "step")).select("conv_id", "place", "step.*").where("edit <> ''")
    other = F.when(F.col("initial") == "u", F.lit("user")).otherwise(F.lit("assistant"))
    messages = edits.join(rows.select("at", "role", "text"), "at", "left").select(
        "conv_id", F.col("place").cast("long").alias("place"), "edit",
        F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") != "D", other).alias("role"),
        F.when(F.col("edit") == "I", F.lit("")).when(F.col("edit") != "D", F.col("text")).alias("text"))
    return Repair(found.drop("steps"), messages)
