"""Jobs over the three landed topics as raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import routing
from tributary.operators.ordering import global_row_number
from tributary.plans import audit, users
from tributary.session import use_utc
from tributary.sources.tables import read_table
from tributary.sources.topics import ARRIVAL, RECORD_KEY, distinct_records

TOPICS = {"audit": "audit_msgs", "envelope": "envelope_msgs", "user": "user_msgs"}


def labelled(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    frames = [
        read_table(spark, root, table).select(F.lit(topic).alias("topic"), *RECORD_KEY, "broker_ts", "value")
        for topic, table in TOPICS.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def union_all_raw_topics(spark: SparkSession, root: str) -> DataFrame:
    """All landed rows of the three topics, labelled by topic, copies kept."""
    return labelled(spark, root)


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: landed rows, distinct records, replays and repeated payloads."""
    rows = labelled(spark, root)
    landed = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("landed_rows"))
    records = distinct_records(rows).groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_payloads"),
        F.count_distinct("value").alias("distinct_payloads"),
    )
    report = landed.join(records, "topic")
    return report.select(
        "topic",
        "landed_rows",
        "records",
        (F.col("landed_rows") - F.col("records")).alias("replayed"),
        "null_payloads",
        "distinct_payloads",
        (F.col("records") - F.col("null_payloads") - F.col("distinct_payloads")).alias("repeated_payloads"),
    )


def topic_records_once(spark: SparkSession, root: str) -> DataFrame:
    """Each audit record once, numbered by arrival."""
    use_utc(spark)
    recs = distinct_records(read_table(spark, root, "audit_msgs"))
    return global_row_number(recs, ARRIVAL).select(*RECORD_KEY, "broker_ts", "value", "arrival_rank")


def connect_audit_user_streams(spark: SparkSession, root: str) -> DataFrame:
    """Audit events and user records as one stream tagged by side."""
    a = audit.audit_parse(spark, root).select(*RECORD_KEY, F.col("type").alias("audit_type"))
    u = users.user_json_table(spark, root).select(*RECORD_KEY, "user_id")
    return routing.connect(a, u, "side", "audit", "user").select(
        "side", *RECORD_KEY, "audit_type", "user_id"
    )


def area_type_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every (area, type) pair of known areas and audit types.

    Both sides are distinct dimension values, so the product is the size of
    the report frame, not of the event data.
    """
    areas = read_table(spark, root, "region_polls").where(F.col("area").isNotNull()).select("area").distinct()
    types = audit.audit_valid_events(spark, root).select("type").distinct()
    return F.broadcast(areas).crossJoin(types)


def audit_grid_totals(spark: SparkSession, root: str) -> DataFrame:
    """Accepted audit events per (area, type) cell of the report frame, 0 for empty cells.

    The report's final pane counts are summed per cell (a partial aggregation,
    so a hot cell costs one row per task) and joined to the small grid.
    """
    totals = audit.audit_minute_report(spark, root).groupBy("area", "type").agg(
        F.sum("count").alias("events"), F.count(F.lit(1)).alias("windows")
    )
    grid = area_type_grid(spark, root)
    return grid.join(totals, ["area", "type"], "left").select(
        "area",
        "type",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"),
    )
