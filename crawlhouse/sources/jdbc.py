"""Relational tables over JDBC, read and written in parallel partitions."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table; with ``partition_column`` and bounds the read is split into
    ``partitions`` range queries that run in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower is None or upper is None:
            bounds = (spark.read.format("jdbc").option("url", url).options(**(properties or {}))
                      .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
                      .load().first())
            lower, upper = bounds["lo"] or 0, bounds["hi"] or 0
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", partitions: int = 8,
               properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Write a DataFrame with ``partitions`` parallel connections, batched inserts."""
    writer = df.repartition(partitions).write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", batch_size).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def sync_registry(spark: SparkSession, url: str, root_tables: dict[str, DataFrame],
                  properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Copy the source registry and audit log to a database and read them back
    partitioned by their keys."""
    keys = {"source_registry": "id_config", "run_log": "log_id"}
    out = {}
    for name, df in root_tables.items():
        write_jdbc(df, url, name, mode="overwrite", properties=properties)
        out[name] = read_jdbc(spark, url, name, keys.get(name), properties=properties)
    return out
