"""Which file paths are staged already, without reading staging."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlhouse.streaming.state import BucketTable

#: Bits of one filter, the size of Spark's bitmaps, and bits set per path.
FILTER_BITS, MARKS = 32_768, 4


class PathIndex:
    """Staged paths in hash buckets, with a Bloom filter for each and the highest ids given so far.

    A lookup asks the filters first and reads only buckets that may hold one of the paths: for new files, next to
    none. Filters take 4 kB a bucket, so all of them fit in memory; they tell well up to some 5,000 paths a bucket (one
    wrong hint in 25), beyond which more buckets are read, never fewer."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.paths = BucketTable(spark, f"{path}/paths", ["file_path"], buckets)
        self.filters = BucketTable(spark, f"{path}/filters", ["bucket"], 1)

    def _marks(self) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(i), "file_path"), F.lit(FILTER_BITS)) for i in range(MARKS)]

    def _bucket(self) -> Column:
        # Other filters than the table's own buckets would not help to choose among these.
        return self.paths._bucket(self.paths._state()["number"]).alias("bucket")

    def fill(self, staged: DataFrame, highest: dict[str, int]) -> None:
        """Take in the paths staged so far, once: a later call changes nothing."""
        if not self.filters.facts():
            self.add(staged, -1, highest)

    def add(self, staged: DataFrame, batch_id: int, highest: dict[str, int]) -> None:
        """Add the paths of newly staged rows, as part of a micro-batch."""
        paths = staged.select("file_path").where("file_path IS NOT NULL").distinct()
        self.paths.update(paths, batch_id)
        marked = paths.select(self._bucket(), F.explode(F.array(*self._marks())).alias("mark"))
        bits = marked.groupBy("bucket").agg(F.bitmap_construct_agg("mark").alias("bits"))
        join = lambda old, new: (new if old is None else old.unionByName(new)).groupBy("bucket").agg(
            F.bitmap_or_agg("bits").alias("bits"))
        self.filters.update(bits, batch_id, join, highest)

    def highest(self, before: int | None = None) -> dict[str, int]:
        return self.filters.facts(before)

    def candidates(self, files: DataFrame, before: int | None = None) -> DataFrame:
        """The paths of ``files`` that the filters can't rule out."""
        paths = files.select("file_path").where("file_path IS NOT NULL").distinct()
        filters = self.filters.read(before)
        if filters is None:
            return paths.limit(0)
        byte = lambda mark: F.conv(F.hex(F.substring(F.col("bits"), (F.floor(mark / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        hit = F.lit(True)
        for mark in self._marks():
            hit &= F.getbit(byte(mark), (mark % 8).cast("int")) == 1
        return paths.withColumn("bucket", self._bucket()).join(filters, "bucket").where(hit).select("file_path")

    def known(self, files: DataFrame, before: int | None = None) -> DataFrame:
        """The paths of ``files`` that were staged before a batch."""
        candidates = self.candidates(files, before)
        stored = self.paths.near(candidates, before)
        return candidates if stored is None else stored.join(candidates, "file_path", "left_semi")
