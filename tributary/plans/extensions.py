"""Jobs that run a caller's own functions through the extension points.

The functions below stand for a caller's code; each job applies one through
the matching helper in ``tributary.operators.udf`` over a whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import udf
from tributary.plans import keyed, text, ticks
from tributary.sources.literal import literal_table
from tributary.sources.tables import read_table


def add_one(n, state):
    """A caller's one-to-one function."""
    return n + 1


def is_even(n, state):
    """A caller's predicate."""
    return n % 2 == 0


def udf_map(spark: SparkSession, root: str) -> DataFrame:
    """Counter ticks mapped by a caller's function and tested by a predicate."""
    t = ticks.counter_source_read(spark, root)
    plus = udf.map_values(spark, add_one, "bigint")
    keep = udf.map_values(spark, is_even, "boolean")
    return t.select("source_id", "n", plus(F.col("n")).alias("mapped"), keep(F.col("n")).alias("kept"))


def line_words(line):
    """A caller's flat-map: the words of a line with their positions."""
    import re

    for pos, word in enumerate(w for w in re.split(r"[^a-z0-9_]+", (line or "").lower()) if w):
        yield pos, word


def udtf_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """Each text line turned into zero or more word rows by a caller's function."""
    return udf.flat_map(
        spark, text.lines(spark, root), line_words, "line", "pos int, word string", ["file_name", "line_no"]
    )


def split_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A caller's per-partition function: whitespace tokens of every line."""
    for batch in batches:
        tokens = batch.assign(token=batch["line"].str.split()).explode("token")
        tokens = tokens[tokens["token"].notna()]
        yield tokens[["file_name", "line_no", "token"]]


def map_partition(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace tokens of all lines produced by a caller's per-partition function."""
    lines = text.lines(spark, root).select("file_name", "line_no", "line")
    return udf.map_partitions(spark, lines, split_partition, "file_name string, line_no bigint, token string")


def add(a, b):
    """A caller's two-argument reduce function."""
    return a + b


def udaf_window_reduce(spark: SparkSession, root: str) -> DataFrame:
    """A caller's reduce folded over each source and 5-second window."""
    t = ticks.counter_source_read(spark, root)
    fold = udf.reduce_groups(spark, add, "bigint")
    out = t.groupBy("source_id", F.window("emitted_at", "5 seconds").alias("w")).agg(fold(F.col("n")).alias("reduced"))
    return out.select("source_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reduced")


def pane_summary(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """A caller's window function: count and time span of all rows of a pane."""
    k, window_start = key
    return pd.DataFrame(
        {
            "key": [k],
            "window_start_ms": [window_start],
            "row_count": [len(rows)],
            "earliest_ms": [rows["ms"].min()],
            "latest_ms": [rows["ms"].max()],
        }
    )


def udf_window_apply(spark: SparkSession, root: str) -> DataFrame:
    """All rows of each key and 3-second event-time window handed to a caller's function."""
    p = keyed.parsed_ok(spark, root).withColumn(
        "window_start_ms", F.floor(F.col("ms") / 3000).cast("bigint") * 3000
    )
    return udf.apply_groups(
        spark,
        p.select("key", "window_start_ms", "ms"),
        ["key", "window_start_ms"],
        pane_summary,
        "key string, window_start_ms bigint, row_count bigint, earliest_ms bigint, latest_ms bigint",
    )


# Display names supplied by a caller for area codes.
AREA_LABELS = [
    ("AREA_NA", "North America"),
    ("AREA_SA", "South America"),
    ("AREA_EU", "Europe"),
]


def literal_source(spark: SparkSession, root: str) -> DataFrame:
    """Caller-supplied literal labels used as a lookup side for the dimension's areas."""
    labels = literal_table(spark, AREA_LABELS, "area string, label string")
    areas = read_table(spark, root, "region_polls").where(F.col("area").isNotNull()).select("area").distinct()
    return areas.join(F.broadcast(labels), "area", "left")
