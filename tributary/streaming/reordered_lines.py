"""Socket lines put back into event-time order per key and 3-second window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.plans import keyed
from tributary.session import scratch_path, use_utc
from tributary.sources.tables import read_table
from tributary.streaming.landing import land_in_slices
from tributary.streaming.windows import ClosedWindows

LINES = "line_id bigint, arrived_at timestamp, line string"


def parsed_lines(lines: DataFrame) -> DataFrame:
    key, ms, ok = keyed.parse_key_millis(F.col("line"))
    return lines.select("line_id", "arrived_at", key.alias("key"), ms.alias("ms"), ok.alias("ok")).where("ok").drop("ok")


def line_windows(spark: SparkSession, out: str, **functions) -> ClosedWindows:
    """Windows of ``key,millis`` lines, closed by the same watermark as the span summary."""
    return ClosedWindows(
        spark, out, parsed_lines, ["key"], "ms", keyed.ARRIVAL, keyed.WINDOW_MS, keyed.DELAY_MS, **functions
    )


def reordered_lines(spark: SparkSession, root: str, batches: int = 3) -> DataFrame:
    """Each parsed line with its window and its place there in event-time order; late lines have no place.

    Lines land in slices of arrival time. The stream is started again for each
    slice and goes on from its checkpoint.
    """
    use_utc(spark)
    folder = scratch_path(spark, "reordered-lines")
    windows = line_windows(spark, f"{folder}/out")
    lines = read_table(spark, root, "burst_lines").select("line_id", "arrived_at", "line")
    for stream, _ in land_in_slices(lines, "arrived_at", batches, f"{folder}/landing"):
        windows.start(stream, f"{folder}/checkpoint").awaitTermination()
    windows.finish()
    start = F.try_subtract(F.col("ms"), F.pmod(F.col("ms"), F.lit(keyed.WINDOW_MS).cast("long")))
    columns = ["line_id", "key", "ms", start.alias("window_start_ms")]
    kept = windows.rows().select(*columns, F.lit(False).alias("late"), "position", "window_rows")
    late = windows.late().select(
        *columns, F.lit(True).alias("late"), F.lit(None).cast("int").alias("position"), F.lit(None).cast("long").alias("window_rows")
    )
    return kept.unionByName(late)
