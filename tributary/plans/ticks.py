"""Jobs over the output of parallel counting sources.

Each source counts 1, 2, 3, ... on its own; a tick is identified by
``(source_id, n)`` and a few are landed twice as identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import routing
from tributary.session import use_utc
from tributary.sources.tables import read_table


def ticks(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "counter_ticks")


def counter_source_read(spark: SparkSession, root: str) -> DataFrame:
    """Each tick once, with the source it came from."""
    return ticks(spark, root).distinct()


def tick_map_project(spark: SparkSession, root: str) -> DataFrame:
    """Each tick with its value plus one and a ``str_`` text label."""
    t = counter_source_read(spark, root)
    return t.select(
        "source_id",
        "n",
        (F.col("n") + 1).alias("n_plus_one"),
        F.concat(F.lit("str_"), F.col("n").cast("string")).alias("label"),
    )


def even(n):
    return F.pmod(n, F.lit(2)) == 0


def tick_even_filter(spark: SparkSession, root: str) -> DataFrame:
    """Only the ticks whose value is even."""
    return counter_source_read(spark, root).where(even(F.col("n")))


def tick_split_select(spark: SparkSession, root: str) -> DataFrame:
    """Each tick tagged ``even`` or ``odd``; ``routing.select_tags`` picks tags."""
    tagged = routing.tag_rows(
        counter_source_read(spark, root), {"even": even(F.col("n")), "odd": ~even(F.col("n"))}
    )
    return tagged.select("source_id", "n", F.col("tags")[0].alias("tag"))


def tick_parity_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Even ticks placed in partition 0 and odd ticks in partition 1."""
    t = counter_source_read(spark, root).withColumn(
        "partition_id", F.pmod(F.col("n"), F.lit(2)).cast("int")
    )
    return routing.place_by_rule(t, F.col("partition_id"), 2).select("source_id", "n", "partition_id")


def tick_replicate(spark: SparkSession, root: str, consumers: int = 4) -> DataFrame:
    """One copy of every tick for each of ``consumers`` consumers."""
    t = counter_source_read(spark, root).select("source_id", "n")
    return routing.replicate(t, consumers).withColumn("consumer", F.col("consumer").cast("int"))


def tumbling(df: DataFrame, time_col: str, seconds: int, keys: list[str], agg) -> DataFrame:
    w = F.window(time_col, f"{seconds} seconds")
    out = df.groupBy(*keys, w.alias("w")).agg(agg)
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *out.columns[len(keys) + 1 :])


def tick_window_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of tick values per source and 5-second window of emission time."""
    return tumbling(counter_source_read(spark, root), "emitted_at", 5, ["source_id"], F.sum("n").alias("total"))


def tick_window_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of ticks per source and 5-second window, with the window bounds."""
    return tumbling(
        counter_source_read(spark, root), "emitted_at", 5, ["source_id"], F.count(F.lit(1)).alias("tick_count")
    )


def tick_global_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of all ticks per 2-second window; partial sums run in parallel."""
    return tumbling(counter_source_read(spark, root), "emitted_at", 2, [], F.sum("n").alias("total"))


def union_tick_streams(spark: SparkSession, root: str) -> DataFrame:
    """Ticks of even and odd sources merged back into one table, copies kept."""
    t = ticks(spark, root)
    evens = t.where(even(F.col("source_id")))
    odds = t.where(~even(F.col("source_id")))
    return evens.unionByName(odds)
