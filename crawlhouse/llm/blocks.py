"""Blocks of standing rows that are prepared once, while any number of other rows streams past them."""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Moving rows that are answered at a time.
STEP = 256


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


Answer = Callable[[pa.RecordBatch], pa.RecordBatch]


def stream_past(standing: DataFrame, moving: DataFrame, key: str, prepare: Callable[[pa.Table], Answer],
                schema: str) -> DataFrame:
    """For each ``key``, ``prepare`` its standing rows once and give the moving rows to the result, batch by batch.

    Both sides are dealt by ``key`` and sorted so that standing rows come first; a task
    holds the standing rows of one key and one batch of moving ones."""
    both = standing.withColumn("moves", F.lit(False)).unionByName(
        moving.withColumn("moves", F.lit(True)), allowMissingColumns=True)
    tasks = int(standing.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, answer = None, [], None
        for batch in batches:
            keys, moves = (batch.column(c).to_numpy(zero_copy_only=False) for c in (key, "moves"))
            turns = np.flatnonzero((keys[1:] != keys[:-1]) | (moves[1:] != moves[:-1])) + 1
            for start, end in zip([0, *turns], [*turns, len(keys)]):
                piece = batch.slice(start, end - start)
                if not moves[start]:
                    parts = [*parts, piece] if keys[start] == current else [piece]
                    current, answer = keys[start], None
                elif keys[start] == current:
                    answer = answer or prepare(pa.Table.from_batches(parts))
                    for at in range(0, piece.num_rows, STEP):
                        yield answer(piece.slice(at, STEP))

    return both.repartition(tasks, key).sortWithinPartitions(key, "moves").mapInArrow(run, schema)
