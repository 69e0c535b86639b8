"""URL filtering by curated rules and a learnt tree of path templates.

Everything is a DataFrame expression; the tree is a table of its nodes."""
from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.sources import tables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: A path segment that names one item: a number (with or without a suffix), a date, a long code.
ITEM = r"^([0-9]+([.][A-Za-z0-9]+)?|[0-9]{4}-[0-9]{2}(-[0-9]{2})?|(?=.*[0-9])[A-Za-z0-9_-]{16,})$"
ANY = "*"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or NULL. A rule ``domain/path`` fits the domain and
    its subdomains where the path starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _purity(bad: Column, good: Column, prior: float, strength: float) -> Column:
    return (bad + prior * strength) / (bad + good + strength)


def path_templates(paths: DataFrame, levels: int = 4, variety: int = 20, z: float = 2.0, prior: float = 0.1,
                   strength: float = 5.0) -> DataFrame:
    """Generalise the paths of each host into templates and rate these.

    ``paths`` has ``host``, ``shape`` (segments, items already as ``*``), ``n``, ``bad``
    and ``good`` (labelled URLs). The tree grows by a level at a time. Below a node,
    a segment becomes a wildcard if the node has at least ``variety`` children with
    fewer than two URLs each on average, or if its labelled purity does not differ
    from that of its labelled siblings by ``z`` standard errors; branches without
    labels are never merged with labelled ones. Segments after the first ``levels``
    stay as they are. Returns (``host``, ``shape``, ``template``, ``purity``): the share of bad
    URLs in the template, smoothed by ``strength`` URLs at the rate ``prior``."""
    spark = paths.sparkSession
    tree = paths.withColumn("template", F.lit(""))
    for level in range(levels):
        segment = F.get("shape", F.lit(level))
        tree = tables.materialize(tree.withColumn("segment", segment), session.fresh_dir(spark, "url-tree"))
        branches = tree.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(
            F.sum("n").alias("b_n"), F.sum("bad").alias("b_bad"), F.sum("good").alias("b_good"))
        nodes = branches.groupBy("host", "template").agg(
            F.count(F.lit(1)).alias("children"), F.sum("b_n").alias("p_n"), F.sum("b_bad").alias("p_bad"),
            F.sum("b_good").alias("p_good"))
        own, rest = F.expr("b_bad + b_good"), F.expr("p_bad + p_good - b_bad - b_good")
        pooled = (F.col("p_bad") + 1) / (F.col("p_bad") + F.col("p_good") + 2)
        differs = F.abs(F.col("b_bad") / own - (F.col("p_bad") - F.col("b_bad")) / rest) > (
            z * F.sqrt(pooled * (1 - pooled) * (1 / own + 1 / rest)))
        similar = (own > 0) & (rest > 0) & ~F.when((own > 0) & (rest > 0), differs)
        scattered = (F.col("children") >= variety) & (F.col("p_n") < 2 * F.col("children"))
        merged = branches.join(nodes, ["host", "template"]).where(scattered | similar).select(
            "host", "template", "segment", F.lit(True).alias("merged"))
        name = F.when(F.col("merged"), F.lit(ANY)).otherwise(F.col("segment"))
        tree = tree.join(merged, ["host", "template", "segment"], "left").select(
            "host", "shape", "n", "bad", "good",
            F.when(F.col("segment").isNull(), F.col("template"))
            .otherwise(F.concat("template", F.lit("/"), name)).alias("template"))
    tail = F.array_join(F.slice("shape", levels + 1, F.greatest(F.size("shape") - levels, F.lit(0))), "/")
    tree = tables.materialize(tree.withColumn("template", F.concat_ws("/", "template", F.when(tail != "", tail))),
                              session.fresh_dir(spark, "url-tree"))
    rated = tree.groupBy("host", "template").agg(
        _purity(F.sum("bad"), F.sum("good"), prior, strength).alias("purity"))
    return tree.select("host", "shape", "template").join(rated, ["host", "template"])


def filter_urls(pages: DataFrame, rules: Mapping[str, str], url: str = "url", key: str = "page_id",
                threshold: float = 0.5) -> DataFrame:
    """Judge every URL: (``key``, ``host``, ``path``, ``rule``, ``template``, ``purity``, ``verdict``).

    ``rules`` maps ``domain/path`` to ``allow`` or ``block``; the longest that fits
    decides. The URLs so decided are the labels from which the template tree is
    rated, and a URL without a rule is blocked if the purity of its template is over
    ``threshold``. A template without labelled URLs is allowed.

    A NULL URL and one without ``://`` have an empty host and path and are judged like
    any other. Repeated rows are judged alike; an empty table gives an empty one."""
    parsed = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    parsed = parsed.withColumn("decided", decided).withColumn(
        "shape", F.transform(segments, lambda s: F.when(s.rlike(ITEM), F.lit(ANY)).otherwise(s)))
    paths = parsed.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("decided") == "block").alias("bad"),
        F.count_if(F.col("decided") == "allow").alias("good"))
    judged = parsed.join(path_templates(paths), ["host", "shape"])
    learnt = F.when(F.col("purity") > threshold, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(key, "host", "path", "rule", "template", "purity",
                         F.coalesce("decided", learnt).alias("verdict"))
