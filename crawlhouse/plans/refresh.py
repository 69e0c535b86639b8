"""The daily run from landing folder to star schema, which may stop anywhere and go on later."""
from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.operators import queue
from crawlhouse.operators.snapshots import snapshots
from crawlhouse.plans import audit, landing, warehouse
from crawlhouse.sources import tables


class Release:
    """Tables that become current together.

    Each table is a step. An attempt writes to a folder of its own; a step that an earlier attempt finished is read back,
    not done again, so later steps see the same rows. ``publish`` then names all folders in one file, the only
    thing readers look at. Nothing is overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.folders = spark, path.rstrip("/"), {}
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, text: str):
        return self._jvm.org.apache.hadoop.fs.Path(text)

    def table(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """The step's table, built unless an earlier attempt finished it."""
        root = self._path(f"{self.path}/{name}")
        attempts = sorted(s.getPath().getName() for s in self._fs.listStatus(root)) if self._fs.exists(root) else []
        done = [a for a in attempts if self._fs.exists(self._path(f"{self.path}/{name}/{a}/_SUCCESS"))]
        attempt = done[0] if done else uuid.uuid4().hex[:12]
        if not done:
            tables.write(build(), f"{self.path}/{name}/{attempt}", partition_by=partition_by)
        self.folders[name] = attempt
        return self.spark.read.parquet(f"{self.path}/{name}/{attempt}")

    def publish(self) -> None:
        draft = self._path(f"{self.path}/{uuid.uuid4().hex[:12]}.draft")
        stream = self._fs.create(draft)
        stream.write(bytearray(json.dumps(self.folders).encode()))
        stream.close()
        self._fs.rename(draft, self._path(f"{self.path}/release.json"))

    def read(self) -> dict[str, DataFrame] | None:
        """The published tables; None before ``publish``."""
        path = self._path(f"{self.path}/release.json")
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            folders = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return {name: self.spark.read.parquet(f"{self.path}/{name}/{attempt}") for name, attempt in folders.items()}


def refresh(files: DataFrame, staging: DataFrame, registry: DataFrame, run_log: DataFrame, categories: DataFrame, out_dir: str,
            now: dt.datetime, source: tuple[str, str] = landing.DEFAULT_SOURCE) -> dict[str, DataFrame]:
    """Stage new run files, build the star schema over all staged items and publish everything at once.

    Published: ``new_items`` and ``run_log`` (rows to append to staging and to the audit log), ``new_sources`` (to append to
    the registry), ``considered`` (each new file, unparsable ones included), ``processed`` (ids of the staged rows read that were still
    waiting), ``dim_authors``, ``dim_videos``, ``dim_date`` and ``fact_videos``. Run again after a stop, with the same ``out_dir``
    and inputs, it goes on where it stopped; after the end it returns what was published.

    Raises ``ValueError``, and publishes nothing, if the star has duplicate keys or orphans."""
    release = Release(files.sparkSession, out_dir)
    done = release.read()
    if done:
        return done
    wanted = files.sparkSession.createDataFrame([(*source, 0)], "source_name string, source_url string, _pos long")
    sources = release.table("sources", lambda: audit.register_sources(registry, wanted))
    release.table("new_sources", lambda: sources.where("created").select(
        "id_config", "source_name", "source_url", F.lit(True).alias("is_active")))
    considered = release.table("considered", lambda: landing.manifest(files, staging))
    new = release.table("new_items", lambda: landing.staged_items(files, considered, staging))
    release.table("run_log", lambda: landing.audit_rows(considered, run_log, sources.select("id_config").limit(1), now))
    everything = with_new_items(staging, new)
    snap = release.table("snapshots", lambda: snapshots(everything, warehouse.SNAPSHOT_FIELDS, ("stage_id", "device_id", "fetched_at", "file_path")))
    star = {name: release.table(name, lambda df=df: df, parts)
            for name, (df, parts) in warehouse.star_tables(snap, categories, keep_device=True).items()}
    warehouse.check_star(star)
    release.table("processed", lambda: everything.where(F.col("processed") == F.lit(False)).select("stage_id"))
    release.publish()
    return release.read()


def with_new_items(staging: DataFrame, new: DataFrame, processed: DataFrame | None = None) -> DataFrame:
    """Staging with the newly staged items, and with the rows named in ``processed`` flagged."""
    rows = staging.unionByName(new.select(*[c for c in new.columns if c in staging.columns]), allowMissingColumns=True)
    return rows if processed is None else queue.mark(rows, processed, "stage_id")


def warehouse_refresh_job(spark: SparkSession, root: str, out_dir: str | None = None,
                          now: dt.datetime = landing.DEFAULT_NOW) -> DataFrame:
    """One daily run over the stored tables; returns the fact."""
    names = (tables.RUN_FILES, tables.CRAWL_STAGING, tables.SOURCE_REGISTRY, tables.RUN_LOG, tables.AUTHOR_CATEGORIES)
    done = refresh(*[tables.scan(spark, root, n) for n in names], out_dir or session.fresh_dir(spark, "refresh"), now)
    return done["fact_videos"].select("videoID", "device_id", F.col("createdAt").alias("fetched_at"), "authorID", "dateKey",
                                      "diggCount", "shareCount", "playCount", "commentCount", "collectCount")
