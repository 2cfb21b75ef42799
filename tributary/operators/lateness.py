"""Event-time watermarks, allowed lateness and late output as batch columns.

The streaming rule being reproduced: rows arrive in a known order; before each
row the watermark is ``max(0, greatest event time of earlier rows) - delay``,
shared by all keys.  A row's tumbling window is ``[start, start + width)`` and
``last = start + width - 1``.  Then

* ``on_time``        if ``watermark < last``: the row joins its pane, which
  fires once when the watermark reaches ``last``;
* ``late_accepted``  if ``last <= watermark < last + grace``: the row joins its
  pane and fires it again at once with the full updated result;
* ``too_late``       otherwise: the row only goes to the late output.

The watermark is a running maximum over arrival order.  A single global window
would run in one task, so arrival time is cut into short buckets: a window
partitioned by bucket gives the running maximum inside each bucket, and a table
with one row per bucket carries the maximum of all earlier buckets.  That table
is summed up by longer spans in the same way, so only one row per span is
ordered in a single task.  Buckets of a few milliseconds keep a burst, such as
a replay of hours within seconds, spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.times import window_start_ms

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"

BUCKET = "_arrival_bucket"
#: Default width of a bucket, and the buckets in a span.
BUCKET_MS = 10
SPAN_BUCKETS = 6_000


def arrival_bucket(arrival_ts: Column, bucket_ms: int) -> Column:
    """Arrival-time bucket used to split the running maximum across tasks."""
    return F.floor(F.unix_millis(arrival_ts) / F.lit(bucket_ms)).cast("bigint")


def classify_arrivals(
    rows: DataFrame,
    *,
    time_ms: str,
    arrival: list[str],
    window_ms: int,
    delay_ms: int,
    grace_ms: int,
    bucket_ms: int = BUCKET_MS,
    initial_max_ms: int | None = None,
) -> DataFrame:
    """Add ``watermark_ms``, ``window_start_ms``, ``last_ms``, ``status`` and
    ``final_watermark_ms`` (the watermark after the last row).

    ``arrival`` lists the ordering columns; the first one must be the arrival
    timestamp.  ``initial_max_ms`` is the greatest event time seen before these
    rows (carried between micro-batches of a stream).  If ``rows`` already has
    the bucket column (for instance
    because the rows were de-duplicated inside the bucket partitioning) it is
    reused, and the window below needs no new shuffle.
    """
    if BUCKET not in rows.columns:
        rows = rows.withColumn(BUCKET, arrival_bucket(F.col(arrival[0]), bucket_ms))
    t = F.col(time_ms)

    # The greatest time of all earlier buckets: of those in the same span, and of
    # earlier spans.  The table comes from the same bucket-partitioned rows as the
    # window below, so both share one shuffle of the input, and so do both uses of
    # the table.  Counting the rows keeps it shared: a maximum alone does not need
    # distinct rows, so Spark would leave out their de-duplication and read and
    # decode the input once more for each use.
    per_bucket = (
        rows.groupBy(BUCKET)
        .agg(F.max(t).alias("_bucket_max"), F.count(F.lit(1)).alias("_bucket_rows"))
        .where("_bucket_rows > 0")
        .withColumn("_span", F.floor(F.col(BUCKET) / SPAN_BUCKETS))
        .repartition("_span")
    )
    in_span = Window.partitionBy("_span").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = per_bucket.groupBy("_span").agg(F.max("_bucket_max").alias("_span_max")).select(
        "_span",
        F.max("_span_max").over(earlier).alias("_max_before_span"),
        F.max("_span_max").over(Window.partitionBy()).alias("_max_overall"),
    )
    carried = per_bucket.withColumn("_max_in_span", F.max("_bucket_max").over(in_span)).join(spans, "_span", "left").select(
        BUCKET, F.greatest("_max_in_span", "_max_before_span").alias("_max_before_bucket"), "_max_overall"
    )
    inside = Window.partitionBy(BUCKET).orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_max_before_in_bucket", F.max(t).over(inside)).join(carried, BUCKET, "left")

    carried_in = F.lit(initial_max_ms if initial_max_ms is not None else 0).cast("bigint")
    watermark = (
        F.greatest(
            F.lit(0).cast("bigint"),
            carried_in,
            F.col("_max_before_bucket"),
            F.col("_max_before_in_bucket"),
        )
        - delay_ms
    )
    start = window_start_ms(t, window_ms)
    # Times near the greatest 64-bit value keep it as the end of their window.
    greatest = F.lit(2**63 - 1).cast("bigint")
    last = F.coalesce(F.try_add(start, F.lit(window_ms - 1)), greatest)
    return (
        rows.withColumn("watermark_ms", watermark)
        .withColumn("window_start_ms", start)
        .withColumn("last_ms", last)
        .withColumn(
            "status",
            F.when(F.col("watermark_ms") < F.col("last_ms"), F.lit(ON_TIME))
            .when(F.col("watermark_ms") < F.coalesce(F.try_add("last_ms", F.lit(grace_ms)), greatest), F.lit(LATE_ACCEPTED))
            .otherwise(F.lit(TOO_LATE)),
        )
        .withColumn(
            "final_watermark_ms",
            F.greatest(F.lit(0).cast("bigint"), carried_in, F.col("_max_overall")) - delay_ms,
        )
        .drop("_max_before_in_bucket", "_max_before_bucket", "_max_overall")
    )


def final_panes(classified: DataFrame, keys: list[str], time_ms: str) -> DataFrame:
    """The last result of each pane: all on-time and accepted-late rows.

    Returns ``keys + window_start_ms, count, max_time_ms``.  The aggregation is
    partial on the map side, so a hot key costs one row per task.
    """
    return (
        classified.where(F.col("status") != TOO_LATE)
        .groupBy(*keys, "window_start_ms")
        .agg(F.count(F.lit(1)).alias("count"), F.max(time_ms).alias("max_time_ms"))
    )


def pane_firings(
    classified: DataFrame, keys: list[str], time_ms: str, arrival: list[str]
) -> DataFrame:
    """Every result a pane emits, with cumulative counts.

    * The on-time firing counts the pane's on-time rows.  Its kind is
      ``on_time`` when the final watermark reached the pane's last
      millisecond, else ``end`` (emitted when a bounded input is flushed).
    * Each accepted-late row fires the pane again with all on-time rows plus
      the late rows up to and including itself.  All on-time rows of a pane
      arrive before its first late row, since the watermark never goes back.

    Returns ``keys + window_start_ms, firing_no, kind, count, max_time_ms``.
    Only the on-time aggregate (one row per pane after a partial
    aggregation) and the late rows are shuffled.
    """
    pane = keys + ["window_start_ms"]
    on_time = (
        classified.where(F.col("status") == ON_TIME)
        .groupBy(*pane)
        .agg(
            F.count(F.lit(1)).alias("on_count"),
            F.max(time_ms).alias("on_max"),
            F.max("last_ms").alias("last_ms"),
            F.max("final_watermark_ms").alias("final_watermark_ms"),
        )
    )
    first = on_time.select(
        *pane,
        F.lit(1).alias("firing_no"),
        F.when(F.col("final_watermark_ms") >= F.col("last_ms"), F.lit("on_time"))
        .otherwise(F.lit("end"))
        .alias("kind"),
        F.col("on_count").alias("count"),
        F.col("on_max").alias("max_time_ms"),
    )

    late = classified.where(F.col("status") == LATE_ACCEPTED).select(*pane, time_ms, *arrival)
    late = late.join(on_time.select(*pane, "on_count", "on_max"), pane, "left")
    running = Window.partitionBy(*pane).orderBy(*arrival).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    later = late.select(
        *pane,
        (
            F.row_number().over(Window.partitionBy(*pane).orderBy(*arrival))
            + F.when(F.col("on_count").isNotNull(), 1).otherwise(0)
        ).alias("firing_no"),
        F.lit("late").alias("kind"),
        (F.coalesce(F.col("on_count"), F.lit(0)) + F.count(F.lit(1)).over(running)).alias("count"),
        F.greatest(F.col("on_max"), F.max(time_ms).over(running)).alias("max_time_ms"),
    )
    return first.unionByName(later)
