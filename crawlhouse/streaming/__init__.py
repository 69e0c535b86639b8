"""Incremental jobs on Structured Streaming.

Inputs are file-source streams (new files in a landing folder or new Parquet
parts of a staged table); progress is in the query checkpoint. Jobs whose state
is a table (staged rows, upserted entities, latest values) use ``foreachBatch``
with versioned outputs: batch N reads only the completed outputs of batches
before N and overwrites only its own, so a replayed batch changes nothing and a
restart resumes after the last committed batch. Pure aggregations use Spark's
own state store.
"""
