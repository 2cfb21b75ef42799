"""Who worked when, and what went on in each area.

Both reports are built from small additive cells, so a stream can keep the cells
and give the same result in whatever order events arrive (``streaming.cells``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.times import lenient_epoch_ms, window_start_ms
from tributary.plans import audit, cleaning
from tributary.sources.topics import distinct_records

#: The longest pause inside a session.
PAUSE_MS = 300_000
MINUTE_MS = 60_000

SESSION_CELL = ["username", "slot_ms", "type", "area"]
SESSION_TOTALS = {"events": "sum", "start_ms": "min", "end_ms": "max"}
ACTIVITY_CELL = ["area", "minute_ms"]
ACTIVITY_TOTALS = {"items": "sum", "audits": "sum"}


def merge_cells(cells: DataFrame, keys: list[str], totals: dict[str, str]) -> DataFrame:
    """One row per key; ``totals`` says how each value column adds up."""
    return cells.groupBy(*keys).agg(*(F.expr(f"{how}({name})").alias(name) for name, how in totals.items()))


def session_cells(records: DataFrame) -> DataFrame:
    """Events per auditor, type, area and slot of the length of a pause.

    Events in one slot are never further apart than a pause, so a slot lies in one
    session, and an auditor with very many events has only a few rows here.
    """
    events = audit.decode_audit(records, "username").where(F.col("reason").isNull() & F.col("username").isNotNull())
    single = events.select(
        "username",
        window_start_ms(F.col("event_ms"), PAUSE_MS).alias("slot_ms"),
        "type",
        "area",
        F.lit(1).cast("long").alias("events"),
        F.col("event_ms").alias("start_ms"),
        F.col("event_ms").alias("end_ms"),
    )
    return merge_cells(single, SESSION_CELL, SESSION_TOTALS)


def sessions(cells: DataFrame) -> DataFrame:
    """Each auditor's sessions in order of time."""
    slots = cells.groupBy("username", "slot_ms").agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"))
    along = Window.partitionBy("username").orderBy("slot_ms")
    pause = F.col("start_ms") - F.lag("end_ms").over(along)
    begins = slots.select("username", "slot_ms", F.coalesce(pause > PAUSE_MS, F.lit(True)).cast("int").alias("begins"))
    numbered = begins.select("username", "slot_ms", F.sum("begins").over(along).cast("int").alias("session_no"))
    return cells.join(numbered, ["username", "slot_ms"]).groupBy("username", "session_no").agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("events").alias("events"),
        F.count_distinct("type").alias("types"),
        F.count_distinct("area").alias("areas"),
    )


def audit_activity(records: DataFrame) -> DataFrame:
    """Audit events per area and minute."""
    events = audit.decode_audit(records).where(F.col("reason").isNull())
    return _per_minute(events, F.col("event_ms"), "audits", F.lit(1))


def item_activity(tagged: DataFrame) -> DataFrame:
    """Items of tagged envelopes per area and minute of the envelope's time."""
    timed = tagged.where(F.col("area").isNotNull()).withColumn("dt_ms", lenient_epoch_ms(F.col("dt")))
    return _per_minute(timed.where(F.col("dt_ms") != 0), F.col("dt_ms"), "items", F.size("items"))


def _per_minute(rows: DataFrame, ms: Column, name: str, number: Column) -> DataFrame:
    counts = {"items": F.lit(0), "audits": F.lit(0), name: number}
    single = rows.select(
        "area", window_start_ms(ms, MINUTE_MS).alias("minute_ms"), *(n.cast("long").alias(c) for c, n in counts.items())
    )
    return merge_cells(single, ACTIVITY_CELL, ACTIVITY_TOTALS).where("items + audits > 0")


def timeline(cells: DataFrame) -> DataFrame:
    """Activity per area and minute with the area's totals so far; an area has at most one row a minute."""
    so_far = Window.partitionBy("area").orderBy("minute_ms").rowsBetween(Window.unboundedPreceding, 0)
    return merge_cells(cells, ACTIVITY_CELL, ACTIVITY_TOTALS).select(
        *ACTIVITY_CELL, *ACTIVITY_TOTALS, *(F.sum(c).over(so_far).alias(f"{c}_so_far") for c in ACTIVITY_TOTALS)
    )


# ---------------------------------------------------------------- queries


def auditor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Work sessions per auditor: begin, end, and how many events, types and areas they covered."""
    return sessions(session_cells(distinct_records(audit.landed_audit(spark, root))))


def area_activity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Items received and audit events done per area and minute, with running totals."""
    audits = audit_activity(distinct_records(audit.landed_audit(spark, root)))
    return timeline(audits.unionByName(item_activity(cleaning.with_area(spark, root))))
