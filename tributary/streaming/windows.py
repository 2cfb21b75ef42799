"""Tumbling event-time windows on a stream, handed over whole once they close.

Rows may arrive out of order. Before each row, in order of arrival, the
watermark is the greatest event time so far less a delay; a row whose window the
watermark has passed is late and goes to a side output. All other rows wait in
the state until their window closes. The rule looks at single rows, so where
batches end changes nothing.

Closed windows are written row by row, numbered by event time. A caller's
function can get all rows of each closed window at once, or a two-argument
function can be folded over a column. State and outputs are kept per batch id
and overwritten by a repeated batch. ``finish`` closes the windows that are
still open when the input ends; more input may follow and then counts as if it
had not been called.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import lateness, udf
from tributary.session import use_utc
from tributary.streaming import state

LAST = 1 << 62


def folded(fn: Callable[[object, object], object], column: str, out: str) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """A window function that folds ``fn`` over ``column`` and returns one row: the keys and ``out``."""

    def fold(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[:1].drop(columns=column)
        return first.assign(**{out: functools.reduce(fn, rows[column].tolist())})

    return fold


class ClosedWindows:
    """Collects a stream's rows in windows per key and passes on each window when it closes."""

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        parse: Callable[[DataFrame], DataFrame],
        keys: list[str],
        time_ms: str,
        arrival: list[str],
        window_ms: int,
        delay_ms: int,
        window_fn: Callable[[tuple, pd.DataFrame], pd.DataFrame] | None = None,
        window_schema: str | None = None,
        late_writer: Callable[[DataFrame, int], None] | None = None,
    ):
        """``parse`` turns a batch into rows with the ``keys``, ``time_ms`` and ``arrival`` columns.

        ``window_fn(key, rows)`` gets every closed window, its rows in order of
        event time, and returns rows of ``window_schema``. ``late_writer(rows,
        batch_id)`` receives each batch's late rows.
        """
        self.spark = spark
        self.out = out.rstrip("/")
        self.parse = parse
        self.keys = keys
        self.time_ms = time_ms
        self.arrival = arrival
        self.window_ms = window_ms
        self.delay_ms = delay_ms
        self.window_fn = window_fn
        self.window_schema = window_schema
        self.late_writer = late_writer

    def _in_order(self, rows: DataFrame) -> DataFrame:
        """Rows of whole windows with their position by event time and the window's size."""
        window = Window.partitionBy(*self.keys, "window_start_ms")
        order = [F.col(self.time_ms), *(F.col(c) for c in reversed(self.arrival))]
        return rows.withColumn("position", F.row_number().over(window.orderBy(*order))).withColumn(
            "window_rows", F.count("*").over(window)
        )

    def _hand_over(self, closed: DataFrame, root: str, version: int) -> None:
        state.write_version(self._in_order(closed), root, version, "rows")
        if self.window_fn:
            rows = state.read_version(self.spark, root, version, "rows").drop("last_ms", "window_rows")
            fn = self.window_fn

            def by_time(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
                return fn(key, found.sort_values("position").drop(columns="position"))

            results = udf.apply_groups(self.spark, rows, [*self.keys, "window_start_ms"], by_time, self.window_schema)
            state.write_version(results, root, version, "results")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one batch; a repeated batch replaces what it wrote before."""
        use_utc(self.spark)
        previous = state.latest_version_before(self.spark, f"{self.out}/state", batch_id)
        greatest = None
        if previous is not None:
            greatest = state.read_version(self.spark, f"{self.out}/state", previous, "greatest").first()[0]
        rows = lateness.classify_arrivals(
            self.parse(batch),
            time_ms=self.time_ms,
            arrival=self.arrival,
            window_ms=self.window_ms,
            delay_ms=self.delay_ms,
            grace_ms=0,
            initial_max_ms=greatest,
        ).drop(lateness.BUCKET, "final_watermark_ms")
        # Stored once: the watermark, the late rows and the windows all read it.
        state.write_version(rows, f"{self.out}/arrived", batch_id, "rows")
        rows = state.read_version(self.spark, f"{self.out}/arrived", batch_id, "rows")
        seen = rows.agg(F.max(self.time_ms)).first()[0]
        if seen is not None:
            greatest = seen if greatest is None else max(seen, greatest)
        late = rows.where(F.col("status") != lateness.ON_TIME).drop("status", "last_ms")
        state.write_version(late, f"{self.out}/late", batch_id, "rows")
        if self.late_writer:
            self.late_writer(state.read_version(self.spark, f"{self.out}/late", batch_id, "rows"), batch_id)

        waiting = rows.where(F.col("status") == lateness.ON_TIME).drop("status", "watermark_ms")
        if previous is not None:
            waiting = waiting.unionByName(state.read_version(self.spark, f"{self.out}/state", previous, "open"))
        is_closed = F.col("last_ms") <= max(0, greatest or 0) - self.delay_ms
        self._hand_over(waiting.where(is_closed), f"{self.out}/closed", batch_id)
        state.write_version(waiting.where(~is_closed), f"{self.out}/state", batch_id, "open")
        state.write_version(
            self.spark.createDataFrame([(greatest,)], "greatest long"), f"{self.out}/state", batch_id, "greatest"
        )
        for part in ("late", "closed", "state"):
            state.mark_committed(self.spark, f"{self.out}/{part}", batch_id)

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Run over all that ``stream`` has to offer now; started again, it goes on from ``checkpoint``.

        Within a batch rows count in order of arrival; a batch must not hold rows
        that arrived before those of an earlier one.
        """
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def finish(self) -> None:
        """The input has ended: hand over the windows that are still open."""
        last = state.latest_version_before(self.spark, f"{self.out}/state", LAST)
        if last is not None:
            self._hand_over(state.read_version(self.spark, f"{self.out}/state", last, "open"), f"{self.out}/ended", last)
            state.mark_committed(self.spark, f"{self.out}/ended", last)

    def _written(self, part: str) -> DataFrame:
        """A part of all closed windows, with those that ``finish`` closed if no batch has followed."""
        versions = [(f"{self.out}/closed", n) for n in state.committed_versions(self.spark, f"{self.out}/closed")]
        last = versions[-1][1] if versions else None
        if last in state.committed_versions(self.spark, f"{self.out}/ended"):
            versions.append((f"{self.out}/ended", last))
        return self.spark.read.parquet(*(f"{state.version_path(root, n)}/{part}" for root, n in versions))

    def rows(self) -> DataFrame:
        """The rows of all closed windows, each with its position and the number of rows in its window."""
        return self._written("rows").drop("last_ms")

    def results(self) -> DataFrame:
        """What the caller's function returned for all closed windows."""
        return self._written("results")

    def late(self) -> DataFrame:
        """All late rows, with the watermark that each met."""
        versions = state.committed_versions(self.spark, f"{self.out}/late")
        return self.spark.read.parquet(*(f"{state.version_path(f'{self.out}/late', n)}/rows" for n in versions))
