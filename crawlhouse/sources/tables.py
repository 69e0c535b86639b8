"""Stored tables. A table is a Parquet folder (or file) named after it under a
root folder; reads are lazy so Catalyst prunes columns and pushes filters into
the scan."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRAWL_STAGING = "crawl_staging"
RUN_FILES = "run_files"
FEED_STAGING = "feed_staging"
RUN_LOG = "run_log"
SCRAPER_RUNS = "scraper_runs"
SOURCE_REGISTRY = "source_registry"
AUTHOR_CATEGORIES = "author_categories"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read a stored table, optionally only some columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def write(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet (new folder by default; never over a folder that
    is being read)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a table."""
    write(df, path, "append", partition_by)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return a DataFrame reading it back. Cuts the
    lineage, so later stages and retries never recompute the input."""
    write(df, path, "errorifexists", partition_by)
    return df.sparkSession.read.parquet(path)
