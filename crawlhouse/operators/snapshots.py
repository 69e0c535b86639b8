"""Crawl snapshots: staged crawl items parsed once into narrow typed columns.

A snapshot is a staged row whose payload is a JSON object with a non-null ``id``
(string or number, read from its exact digits). A file staged twice repeats its
rows with new staging ids, so rows equal in ``file_path`` and payload count once,
as the copy with the smallest ``stage_id``. "Latest" means the greatest
``(fetched_at, stage_id)``, so a file staged late never overrides newer data.

Scale notes. The payload is parsed on the map side and only the typed fields a
job asks for travel through shuffles; the JSON text never does. Copies are
recognised by a 128-bit content fingerprint (the payload hashed with two different
xxHash64 seeds) plus its length, scoped to one file path, so the de-duplication shuffle
moves a few dozen bytes per row. Every reduction is a ``groupBy`` with partial
aggregation, so a creator or video holding a large share of all rows is reduced
inside each map task before anything is shuffled.
"""
from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlhouse.functions import json as J
from crawlhouse.functions import times

COUNTERS = ("playCount", "diggCount", "shareCount", "commentCount", "collectCount")
ROW_COLUMNS = ("stage_id", "device_id", "fetched_at", "run_id", "file_path", "processed")
FINGERPRINT = ("_fp1", "_fp2", "_fp_len")


# Typed fields of a crawl item. Each names the JSON paths it reads (with the Spark
# type the JSON reader converts them to) and builds its column from the parsed
# struct ``_j``. The reader gives NULL for a missing key, a JSON null, or a value of
# another JSON type (a string "123" or 12.5 read as BIGINT is NULL, so counters are
# integer JSON numbers only); a STRING field reads a number as its exact digits.
# Arrays of objects are read as JSON texts per element, so one odd element does not
# hide the others.
def _digits(c: Column) -> Column:
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def _names(c: Column, field: str) -> Column:
    return F.transform(c, lambda e: F.get_json_object(e, f"$.{field}"))


def _post_time(j: Column) -> Column:
    epoch = times.epoch_seconds_to_ntz(j["createTime"])
    return F.coalesce(epoch, times.iso_prefix_time(j["createTimeISO"]))


def _post_time_source(j: Column) -> Column:
    epoch = times.epoch_seconds_to_ntz(j["createTime"])
    iso = times.iso_prefix_time(j["createTimeISO"])
    return F.when(epoch.isNotNull(), F.lit("epoch")).when(iso.isNotNull(), F.lit("iso"))


FIELDS: dict[str, tuple[dict[str, str], Callable[[Column], Column]]] = {
    "videoID": ({"id": "string"}, lambda j: _digits(j["id"])),
    "authorID": ({"authorMeta.id": "string"}, lambda j: _digits(j["authorMeta"]["id"])),
    "authorName": ({"authorMeta.name": "string"}, lambda j: j["authorMeta"]["name"]),
    "avatar": ({"authorMeta.avatar": "string"}, lambda j: j["authorMeta"]["avatar"]),
    "fans": ({"authorMeta.fans": "bigint"}, lambda j: j["authorMeta"]["fans"]),
    "text": ({"text": "string"}, lambda j: j["text"]),
    "duration": ({"videoMeta.duration": "bigint"}, lambda j: j["videoMeta"]["duration"].try_cast("int")),
    "createTime": ({"createTime": "double", "createTimeISO": "string"}, _post_time),
    "createTimeSource": ({"createTime": "double", "createTimeISO": "string"}, _post_time_source),
    "error": ({"error": "string"}, lambda j: j["error"]),
    "errorVideoID": ({"url": "string"}, lambda j: F.regexp_extract(j["url"], "/video/([0-9]+)", 1).try_cast("bigint")),
    "privateAccount": ({"authorMeta.privateAccount": "boolean"}, lambda j: j["authorMeta"]["privateAccount"]),
    "webVideoUrl": ({"webVideoUrl": "string"}, lambda j: j["webVideoUrl"]),
    "playCount": ({"playCount": "bigint"}, lambda j: j["playCount"]),
    "diggCount": ({"diggCount": "bigint"}, lambda j: j["diggCount"]),
    "shareCount": ({"shareCount": "bigint"}, lambda j: j["shareCount"]),
    "commentCount": ({"commentCount": "bigint"}, lambda j: j["commentCount"]),
    "collectCount": ({"collectCount": "bigint"}, lambda j: j["collectCount"]),
    "hashtagNames": ({"hashtags": "array<string>"}, lambda j: _names(j["hashtags"], "name")),
    "musicId": ({"musicMeta.musicId": "string"}, lambda j: j["musicMeta"]["musicId"]),
    "countryCode": ({"locationMeta.countryCode": "string"}, lambda j: j["locationMeta"]["countryCode"]),
    "stickerIds": ({"effectStickers": "array<string>"}, lambda j: _names(j["effectStickers"], "ID")),
    "subtitleLanguages": ({"videoMeta.subtitleLinks": "array<string>"},
                          lambda j: _names(j["videoMeta"]["subtitleLinks"], "language")),
    "mentionIds": ({"detailedMentions": "array<string>"},
                   lambda j: F.transform(_names(j["detailedMentions"], "id"), _digits)),
}


def reader_schema(fields: Iterable[str]) -> str:
    """The narrowest JSON reader schema (DDL) covering the requested fields."""
    tree: dict = {}
    for name in fields:
        for path, type_ in FIELDS[name][0].items():
            node = tree
            parts = path.split(".")
            for part in parts[:-1]:
                node = node.setdefault(part, {})
            node[parts[-1]] = type_

    def ddl(node: dict) -> str:
        return ", ".join(f"`{k}`: {ddl_type(v)}" for k, v in node.items())

    def ddl_type(v) -> str:
        return f"struct<{ddl(v)}>" if isinstance(v, dict) else v

    return ddl(tree) if tree else "`id`: string"


def parse_items(staging: DataFrame, fields: Iterable[str], keep: Iterable[str] = ROW_COLUMNS) -> DataFrame:
    """One row per staged row: the kept staging columns, the payload fingerprint,
    ``is_object`` and the requested typed fields. The payload is read once, with a
    schema holding only what the fields need. (A filter on a typed field placed
    directly on this result is pushed under the projection by the optimizer and
    re-reads the payload; jobs filter after an aggregation where they can.)"""
    fields = list(dict.fromkeys(fields))
    keep = [c for c in keep if c in staging.columns]
    schema = "struct<" + reader_schema(fields or ["videoID"]) + ">"
    parsed = staging.select(
        *keep,
        F.xxhash64("raw_json").alias("_fp1"),
        F.xxhash64(F.lit("crawlhouse"), "raw_json").alias("_fp2"),
        F.length("raw_json").alias("_fp_len"),
        J.is_object_text("raw_json").alias("_obj_text"),
        F.from_json("raw_json", schema, {"mode": "PERMISSIVE"}).alias("_j"),
    )
    j = F.col("_j")
    return parsed.select(
        *keep, *FINGERPRINT,
        (F.col("_obj_text") & j.isNotNull()).alias("is_object"),
        *[FIELDS[name][1](j).alias(name) for name in fields],
    )


def first_copies(items: DataFrame) -> DataFrame:
    """One row per (file_path, payload fingerprint): the copy with the smallest stage_id, with all
    its own values. NULL paths count as equal to each other. Only path and fingerprint are grouping
    keys; copies are reduced in each task before the shuffle."""
    keys = [c for c in ("file_path", *FINGERPRINT) if c in items.columns]
    row = F.min_by(F.struct(*[c for c in items.columns if c not in keys]), "stage_id")
    return items.groupBy(*keys).agg(row.alias("_row")).select(*keys, "_row.*").select(*items.columns)


def dedupe(items: DataFrame) -> DataFrame:
    """``first_copies`` without the fingerprint."""
    return first_copies(items).drop(*FINGERPRINT)


def snapshots(staging: DataFrame, fields: Iterable[str] = ("videoID",),
              keep: Iterable[str] = ("stage_id", "device_id", "fetched_at", "file_path")) -> DataFrame:
    """De-duplicated crawl snapshots with the requested typed fields (videoID is
    always included). The non-null-id filter runs after the de-duplication so the
    optimizer cannot push it under the payload read and read it twice."""
    fields = ["videoID", *[f for f in fields if f != "videoID"]]
    items = parse_items(staging, fields, keep).drop("is_object")
    return dedupe(items).where(F.col("videoID").isNotNull())


def latest_order() -> Column:
    """The order that defines "latest": (fetched_at, stage_id)."""
    return F.struct("fetched_at", "stage_id")


def latest(df: DataFrame, keys: Iterable[str], cols: Iterable[str], order: Column | None = None) -> DataFrame:
    """Per key, the values of the latest row (NULL values are taken as they are)."""
    o = latest_order() if order is None else order
    return df.groupBy(*keys).agg(*[F.max_by(c, o).alias(c) for c in cols])


def with_dates(df: DataFrame) -> DataFrame:
    """Add the crawl day of fetched_at as ``date`` and ``dateKey`` (yyyyMMdd)."""
    return df.withColumn("date", F.to_date("fetched_at")).withColumn("dateKey", times.date_key(F.col("fetched_at")))


def day_snapshots(snap: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Each video's latest snapshot within each crawl day."""
    cols = list(cols)
    dated = with_dates(snap)
    return latest(dated, ["videoID", "dateKey"], ["date", "fetched_at", "stage_id", *cols])
