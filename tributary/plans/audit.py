"""The audit report: counts per type, area and event-time minute.

Input is the landed audit topic: JSON ``{"dt", "type", "username", "area"}``
messages where ``dt`` is event time as ``yyyy-MM-dd HH:mm:ss`` text.  The job

1. collapses repeated landings of a record and decodes it (``audit_parse``),
2. quarantines records it cannot use with a reason (``audit_rejects``),
3. classifies each usable row against a 10 s watermark with 30 s of allowed
   lateness (``audit_watermark_status``),
4. emits the on-time firing, the late corrections and the end-of-input flush
   of each one-minute pane (``audit_report_firings``), the final row per pane
   (``audit_minute_report``) and one search document per pane
   (``audit_report_documents``),
5. writes rows that are too late to a late-data log (``audit_late_log``).

A window whose start does not fit a timestamp has a null ``window_start``.
All steps are DataFrame operations; the only shuffles are the de-duplication
(which shares its partitioning with the watermark window), the small per-bucket
watermark table, the partial aggregation per pane and the late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.json_fields import is_json_object, with_text_fields
from tributary.functions.times import format_epoch_ms, lenient_epoch_ms, time_from_ms, window_start_ms
from tributary.operators import lateness
from tributary.session import use_utc
from tributary.sources.tables import read_table
from tributary.sources.topics import ARRIVAL, RECORD_KEY, distinct_records

WINDOW_MS = 60_000
DELAY_MS = 10_000
GRACE_MS = 30_000
BUCKET_MS = lateness.BUCKET_MS
REPORT_KEYS = ["type", "area"]
TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def landed_audit(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "audit_msgs")


def decode_audit(records: DataFrame, *more: str) -> DataFrame:
    """Decoded fields of each row, those named in ``more`` too, and a reject reason (null when usable)."""
    names = ["dt", "type", "area", *more]
    fields = with_text_fields(records.select(*RECORD_KEY, "broker_ts", "value"), "value", names)
    # The event time is computed in a one-element generator so that filters
    # on it are not pushed below it and the time is parsed once per row.
    decoded = fields.select(
        "*", F.explode(F.array(lenient_epoch_ms(F.col("dt")))).alias("event_ms")
    ).withColumn("is_object", is_json_object(F.col("value")))
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("is_object"), "bad_json")
        .when(F.col("dt").isNull(), "missing_dt")
        .when(F.col("event_ms") == 0, "bad_time")
        .when(F.col("type").isNull() | F.col("area").isNull(), "null_key")
    )
    return decoded.withColumn("reason", reason)


def decoded_records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records, decoded, with the payload kept for quarantine."""
    return decode_audit(distinct_records(landed_audit(spark, root)))


def parsed(spark: SparkSession, root: str) -> DataFrame:
    """Decoded records that are JSON objects with a non-null ``dt``."""
    d = decoded_records(spark, root)
    return d.where(F.col("is_object") & F.col("dt").isNotNull())


def valid_rows(landed: DataFrame) -> DataFrame:
    """Usable events, de-duplicated inside the arrival-bucket partitioning.

    Payloads are decoded on the map side and only the narrow decoded columns
    are shuffled.  The watermark window and the per-bucket maximum that
    follow are clustered on the same bucket, so they reuse this one shuffle.
    """
    # json_tuple yields no fields unless the payload is one JSON object, so a
    # present dt already implies an object and the payload is not parsed a
    # second time to check it.
    usable = (
        F.col("dt").isNotNull()
        & (F.col("event_ms") != 0)
        & F.col("type").isNotNull()
        & F.col("area").isNotNull()
    )
    narrow = (
        decode_audit(landed)
        .where(usable)
        .select(
            lateness.arrival_bucket(F.col("broker_ts"), BUCKET_MS).alias(lateness.BUCKET),
            *RECORD_KEY,
            "broker_ts",
            "event_ms",
            "type",
            "area",
        )
    )
    return distinct_records(narrow, lateness.BUCKET)


def valid(spark: SparkSession, root: str) -> DataFrame:
    return valid_rows(landed_audit(spark, root))


def classified(spark: SparkSession, root: str) -> DataFrame:
    return lateness.classify_arrivals(
        valid(spark, root),
        time_ms="event_ms",
        arrival=ARRIVAL,
        window_ms=WINDOW_MS,
        delay_ms=DELAY_MS,
        grace_ms=GRACE_MS,
        bucket_ms=BUCKET_MS,
    )


# ---------------------------------------------------------------- queries


def event_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Audit ``dt`` text read leniently as UTC epoch milliseconds (0 if unreadable)."""
    return parsed(spark, root).select(*RECORD_KEY, "dt", "event_ms")


def audit_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each audit record as (event time, type, area); the user name is dropped."""
    return parsed(spark, root).select(*RECORD_KEY, "broker_ts", "event_ms", "type", "area")


def audit_valid_events(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows with a real event time and both grouping fields present."""
    return valid(spark, root).select(*RECORD_KEY, "broker_ts", "event_ms", "type", "area")


def audit_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records the report cannot use, with the first reason that applies."""
    d = decoded_records(spark, root)
    return d.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason", "value")


def audit_watermark_status(spark: SparkSession, root: str) -> DataFrame:
    """Each usable event with the watermark it met and its lateness status."""
    return classified(spark, root).select(
        *RECORD_KEY,
        "event_ms",
        "watermark_ms",
        time_from_ms(F.col("window_start_ms")).alias("window_start"),
        "status",
    )


def _pane_columns(df: DataFrame) -> list:
    return [
        time_from_ms(F.col("window_start_ms")).alias("window_start"),
        "type",
        "area",
    ]


def audit_minute_report(spark: SparkSession, root: str) -> DataFrame:
    """Final count per (type, area, minute) including accepted late rows."""
    panes = lateness.final_panes(classified(spark, root), REPORT_KEYS, "event_ms")
    return panes.select(
        *_pane_columns(panes),
        format_epoch_ms(F.col("max_time_ms"), with_millis=False).alias("time"),
        "count",
    )


def audit_report_firings(spark: SparkSession, root: str) -> DataFrame:
    """Every firing per pane: on-time, each late correction, end-of-input flush."""
    firings = lateness.pane_firings(classified(spark, root), REPORT_KEYS, "event_ms", ARRIVAL)
    return firings.select(
        *_pane_columns(firings),
        F.col("firing_no").cast("int").alias("firing_no"),
        "kind",
        format_epoch_ms(F.col("max_time_ms"), with_millis=False).alias("time"),
        "count",
    )


def late_lines(classified_rows: DataFrame, *more: str) -> DataFrame:
    """Too-late rows as ``millis<TAB>type<TAB>area`` lines for the late-data topic, with the columns in ``more``."""
    return classified_rows.where(F.col("status") == lateness.TOO_LATE).select(
        *RECORD_KEY,
        "event_ms",
        F.concat_ws("\t", F.col("event_ms").cast("string"), "type", "area").alias("line"),
        *more,
    )


def audit_late_log(spark: SparkSession, root: str) -> DataFrame:
    """Too-late audit events as tab-separated lines for the late-data topic."""
    return late_lines(classified(spark, root))


def report_documents(report: DataFrame) -> DataFrame:
    """One search document per pane, with an id that depends only on the pane.

    A later firing of the same pane produces the same id, so indexing it
    overwrites the earlier document instead of adding a second one.
    """
    doc_id = F.sha2(
        F.to_json(F.struct(F.unix_millis("window_start").alias("w"), "type", "area")), 256
    )
    document = F.to_json(F.struct("time", "type", "area", "count"))
    return report.select(
        doc_id.alias("doc_id"), "window_start", "type", "area", document.alias("document")
    )


def audit_report_documents(spark: SparkSession, root: str) -> DataFrame:
    """One search document per report window, keyed so a later firing replaces it."""
    return report_documents(audit_minute_report(spark, root))


def audit_minute_counts_plain(spark: SparkSession, root: str) -> DataFrame:
    """Counts per (type, area, minute) over all usable rows, lateness ignored."""
    v = valid(spark, root).withColumn(
        "window_start_ms", window_start_ms(F.col("event_ms"), WINDOW_MS)
    )
    panes = v.groupBy("type", "area", "window_start_ms").agg(
        F.count(F.lit(1)).alias("count"), F.max("event_ms").alias("max_time_ms")
    )
    return panes.select(
        *_pane_columns(panes),
        format_epoch_ms(F.col("max_time_ms"), with_millis=False).alias("time"),
        "count",
    )


def late_rate_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Per area and hour: on-time, accepted-late and too-late event counts."""
    c = classified(spark, root).withColumn(
        "hour_start", F.date_trunc("hour", time_from_ms(F.col("window_start_ms")))
    )
    return c.groupBy("area", "hour_start").agg(
        F.count(F.when(F.col("status") == lateness.ON_TIME, 1)).alias("on_time"),
        F.count(F.when(F.col("status") == lateness.LATE_ACCEPTED, 1)).alias("late_accepted"),
        F.count(F.when(F.col("status") == lateness.TOO_LATE, 1)).alias("too_late"),
    )


def busiest_panes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` report windows with the highest final counts.

    A global top-n: each task keeps its best ``n`` and one task merges them.
    """
    report = audit_minute_report(spark, root)
    top = report.orderBy(
        F.col("count").desc(), "window_start", "type", "area"
    ).limit(n)
    rank = F.row_number().over(
        Window.orderBy(F.col("count").desc(), "window_start", "type", "area")
    )
    return top.select(
        rank.cast("int").alias("rank"), "window_start", "type", "area", "count"
    )
