"""crawlhouse: a Spark warehouse for repeated crawls of short-video metadata.

Run files from a hosted scraper land as JSON arrays; they are staged item by item
with lineage, transformed into creators and videos with ordered upserts, and
loaded into an engagement star schema with a snapshot fact. Everything is a
DataFrame transformation (batch or Structured Streaming); I/O stays at the edges
and the current time is always an argument.

Layout:
  functions/  column expressions (JSON paths, numbers, times, text)
  sources/    table, landing-file, JDBC and remote-dataset readers and writers
  operators/  reusable DataFrame operators (snapshots, upserts, keys, checks,
              graph, sketches, sequences)
  plans/      the jobs: each reads named tables from a folder and returns a
              DataFrame
  streaming/  incremental versions of the staging, transform and warehouse jobs
"""
