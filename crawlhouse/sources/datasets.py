"""Remote scraper datasets read in parallel pages.

A finished scraper run stores its items in a dataset that is read page by page
(offset, limit). The manifest of runs is exploded into pages, the pages are
spread over the cluster, and each task fetches its pages with ``mapInArrow``, so
no single task or the driver holds a whole dataset. The caller supplies the page
fetcher: ``http_page_fetcher`` for the hosted API, ``folder_page_fetcher`` for
datasets exported to shared storage as JSON Lines.
"""
from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlhouse.sources.landing import file_system

PageFetcher = Callable[[str, int, int], list[str]]
ITEM_SCHEMA = "run_id string, dataset_id string, pos bigint, item string"
#: A task hands its pages on when they hold this much, however many it has to fetch.
HELD_BYTES = 8 << 20


def finished_runs(runs: DataFrame) -> DataFrame:
    """Runs whose dataset is complete: status SUCCEEDED and a finish time."""
    return runs.where((F.col("status") == "SUCCEEDED") & F.col("finished_at").isNotNull()).select(
        "run_id", "dataset_id", "item_count")


def pages(manifest: DataFrame, page_size: int) -> DataFrame:
    """One row per page (run_id, dataset_id, offset, limit, last) that the reported item count promises."""
    n_pages = F.greatest(F.ceil(F.coalesce(F.col("item_count"), F.lit(0)) / F.lit(page_size)), F.lit(1)).cast("int")
    numbered = manifest.withColumn("_last", n_pages - 1).withColumn("_page", F.explode(F.sequence(F.lit(0), F.col("_last"))))
    return numbered.select(
        "run_id", "dataset_id", (F.col("_page") * page_size).cast("bigint").alias("offset"),
        F.lit(page_size).cast("bigint").alias("limit"), (F.col("_page") == F.col("_last")).alias("last"))


def read_datasets(manifest: DataFrame, fetch_page: PageFetcher, page_size: int = 1000,
                  partitions: int | None = None) -> DataFrame:
    """Every item of the manifest's datasets, tagged with run and dataset id and
    its 0-based position. Page fetches run on executors. The reported item count only
    spreads the work: whoever reads the last promised page reads on until a page is empty."""
    p = pages(manifest, page_size)
    n = partitions or max(1, manifest.sparkSession.sparkContext.defaultParallelism)
    p = p.repartition(n, "dataset_id", "offset")

    schema = pa.schema([("run_id", pa.string()), ("dataset_id", pa.string()), ("pos", pa.int64()), ("item", pa.string())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for run_id, ds, off, lim, last in zip(*(batch.column(c).to_pylist() for c in ("run_id", "dataset_id", "offset", "limit", "last"))):
                while items := fetch_page(ds, off, lim):
                    n = len(items)
                    held.append(pa.RecordBatch.from_arrays(
                        [pa.array([run_id] * n, pa.string()), pa.array([ds] * n, pa.string()),
                         pa.array(range(off, off + n), pa.int64()), pa.array(items, pa.string())], schema=schema))
                    size += held[-1].nbytes
                    if size >= HELD_BYTES:
                        yield pa.concat_batches(held)
                        held, size = [], 0
                    if not last:
                        break
                    off += lim
        if held:
            yield pa.concat_batches(held)

    return p.mapInArrow(fetch, ITEM_SCHEMA)


def http_page_fetcher(base_url: str, token: str | None = None, timeout: float = 30.0) -> PageFetcher:
    """Fetch pages from a hosted dataset API: ``GET {base_url}/datasets/{id}/items
    ?offset=&limit=&format=json`` returning a JSON array."""
    def fetch(dataset_id: str, offset: int, limit: int) -> list[str]:
        query = urllib.parse.urlencode({"offset": offset, "limit": limit, "format": "json"})
        req = urllib.request.Request(f"{base_url.rstrip('/')}/datasets/{urllib.parse.quote(dataset_id)}/items?{query}")
        if token:
            req.add_header("Authorization", f"Bearer {token}")
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return [json.dumps(x, ensure_ascii=False) for x in json.load(resp)]
    return fetch


def folder_page_fetcher(folder: str) -> PageFetcher:
    """Fetch pages from datasets that ``export_pages`` has written to ``folder``, a shared path or
    a URI. A page is a folder of its own, so each fetch reads only that page."""

    def fetch(dataset_id: str, offset: int, limit: int) -> list[str]:
        files, root = file_system(folder)
        page = f"{root}/dataset_id={urllib.parse.quote(dataset_id)}/offset={offset}"
        found = files.get_file_info(fs.FileSelector(page, allow_not_found=True))
        rows = []
        for info in found:
            if info.base_name.endswith(".json"):
                with files.open_input_stream(info.path) as lines:
                    rows += [json.loads(line) for line in lines.read().decode("utf-8").splitlines() if line]
        return [row["item"] for row in sorted(rows, key=lambda row: row["pos"])][:limit]
    return fetch


def export_pages(items: DataFrame, folder: str, page_size: int) -> None:
    """Write datasets as pages of JSON Lines: ``items`` has dataset_id, pos (from 0) and item."""
    offset = (F.floor(F.col("pos") / page_size) * page_size).cast("bigint")
    items.select("dataset_id", offset.alias("offset"), "pos", "item").repartition("dataset_id", "offset").write.partitionBy(
        "dataset_id", "offset").json(folder)
