"""Planned crawls against the audit log: which succeeded, failed or never reported."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlhouse import session
from crawlhouse.sources import tables

#: Fields of a schedule with their least and greatest value; weekday 0 is Monday.
FIELDS = {"minute": (0, 59), "hour": (0, 23), "day": (1, 31), "month": (1, 12), "weekday": (0, 6)}
ZONE = "Asia/Ho_Chi_Minh"
#: Clocks of all time zones change at full quarter hours.
SLOT = 15


def field_values(text: Column, low: int, high: int) -> Column:
    """Numbers that a schedule field stands for: a comma list of ``*``, ``*/step``, ``n``, ``a-b`` and ``a-b/step``
    within ``low`` to ``high``. NULL if any part is something else."""
    number = lambda part, pattern: F.regexp_extract(part, pattern, 1).try_cast("decimal(38,0)")

    def expanded(part: Column) -> Column:
        first = F.when(F.startswith(part, F.lit("*")), low).otherwise(number(part, r"^([0-9]+)"))
        last = F.when(F.startswith(part, F.lit("*")), high).when(part.contains("-"), number(part, r"-([0-9]+)")).otherwise(first)
        step = F.when(part.contains("/"), number(part, r"/([0-9]+)")).otherwise(1)
        right = part.rlike(r"^(\*(/[0-9]+)?|[0-9]+(-[0-9]+(/[0-9]+)?)?)\z") & (first >= low) & (last <= high) & (first <= last) & (step > 0)
        return F.when(right, F.sequence(
            first.cast("int"), last.cast("int"), F.least(step, F.lit(high + 1)).cast("int")))

    parts = F.transform(F.split(text, ","), expanded)
    return F.when(F.forall(parts, lambda p: p.isNotNull()), F.array_distinct(F.flatten(parts)))


def schedules(registry: DataFrame) -> DataFrame:
    """Active sources with the values of each schedule field, and whether the schedule is ``valid``."""
    parts = F.filter(F.split("schedule_time", r"\s+"), lambda x: x != "")
    read = registry.where("is_active").select("id_config", "schedule_time", parts.alias("_parts")).select(
        "id_config", "schedule_time", (F.size("_parts") == 5).alias("_whole"),
        *[field_values(F.get("_parts", F.lit(i)), *limits).alias(name) for i, (name, limits) in enumerate(FIELDS.items())])
    valid = F.coalesce(F.col("_whole"), F.lit(False))
    for name in FIELDS:
        valid &= F.col(name).isNotNull()
    return read.withColumn("valid", valid).drop("_whole")


def planned_crawls(registry: DataFrame, span: DataFrame, zone: str = ZONE) -> DataFrame:
    """(``id_config``, ``planned_at`` in UTC) of each minute at which all fields of a source's schedule match the clock of
    ``zone``. ``span`` is one row with the first and last time, ``lo`` and ``hi``.

    The clock is read at each quarter of an hour, so hours that a change of the clock repeats or leaves out count as they occur."""
    quarter = F.expr(f"interval {SLOT} minutes")
    start = F.date_trunc("hour", "lo").cast("timestamp_ntz")
    slots = schedules(registry).where("valid").join(F.broadcast(span), how="cross").where("lo IS NOT NULL").withColumn(
        "slot", F.explode(F.sequence(start, F.col("hi"), quarter)))
    clock = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("slot"))
    for name, read in {"hour": F.hour, "day": F.dayofmonth, "month": F.month, "weekday": F.weekday}.items():
        slots = slots.where(F.array_contains(name, read(clock)))
    here = F.filter("minute", lambda m: (m >= F.minute(clock)) & (m < F.minute(clock) + SLOT))
    at = F.timestamp_add("MINUTE", F.col("m") - F.minute(clock), F.col("slot"))
    return slots.withColumn("m", F.explode(here)).select("id_config", at.alias("planned_at"), "lo", "hi").where(
        F.col("planned_at").between(F.col("lo"), F.col("hi"))).select("id_config", "planned_at")


def schedule_adherence(registry: DataFrame, run_log: DataFrame, zone: str = ZONE) -> DataFrame:
    """Outcome of every planned crawl of the active sources within the log's span: (``id_config``, ``planned_at``,
    ``attempts``, ``result``), ``success``, ``failed`` or ``missed``.

    Attempts are the log rows of the source from a planned time until before its next one. Schedules have minutes, so
    rows are first summed up per minute; each then takes the last planned time of its day, or of the days before."""
    log = run_log.where("extract_time IS NOT NULL")
    span = log.agg(F.min("extract_time").alias("lo"), F.max("extract_time").alias("hi"))
    minute = F.date_trunc("minute", "extract_time").cast("timestamp_ntz")
    tried = log.where("id_config IS NOT NULL").groupBy("id_config", minute.alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.coalesce(F.col("status") == "SUCCESS", F.lit(False))).alias("ok"))
    planned = planned_crawls(registry, span, zone)
    both = planned.select("id_config", F.col("planned_at").alias("at"), "planned_at", F.lit(0).cast("long").alias("n"), F.lit(False).alias("ok")).unionByName(
        tried.withColumn("planned_at", F.lit(None).cast("timestamp_ntz"))).withColumn("day", F.to_date("at"))
    in_day = F.max("planned_at").over(Window.partitionBy("id_config", "day").orderBy("at"))
    earlier = F.max("last").over(Window.partitionBy("id_config").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = both.groupBy("id_config", "day").agg(F.max("planned_at").alias("last")).select("id_config", "day", earlier.alias("earlier"))
    placed = both.withColumn("in_day", in_day).join(days, ["id_config", "day"])
    done = placed.groupBy("id_config", F.coalesce("in_day", "earlier").alias("planned_at")).agg(
        F.sum("n").alias("attempts"), F.max("ok").alias("ok")).where("planned_at IS NOT NULL")
    result = F.when(F.col("ok"), F.lit("success")).when(F.col("attempts") > 0, F.lit("failed")).otherwise(F.lit("missed"))
    return done.select("id_config", "planned_at", "attempts", result.alias("result"))


def crawl_schedule_adherence_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Outcomes of all planned crawls; active sources with an invalid schedule are written to ``out_dir/invalid``."""
    out_dir = out_dir or session.fresh_dir(spark, "schedules")
    registry = tables.scan(spark, root, tables.SOURCE_REGISTRY)
    tables.write(schedules(registry).where("NOT valid").select("id_config", "schedule_time"), f"{out_dir}/invalid")
    return schedule_adherence(registry, tables.scan(spark, root, tables.RUN_LOG))
