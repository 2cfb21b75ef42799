"""Counts that a stream adds up, kept as one part per batch.

A part is written under its batch id, so a repeated batch replaces its own part
and nothing counts twice. Late events need no care: they only add to their cell.
Every few batches the parts are folded into one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tributary.plans.sessions import merge_cells
from tributary.session import use_utc
from tributary.streaming import state

LAST = 1 << 62


class CellTable:
    """``totals`` per ``keys``, where ``count`` turns a batch of topic records into cells."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        count: Callable[[DataFrame], DataFrame],
        keys: list[str],
        totals: dict[str, str],
        fold_every: int = 20,
    ):
        self.spark, self.count, self.keys, self.totals, self.fold_every = spark, count, keys, totals, fold_every
        self.parts, self.folds = f"{root.rstrip('/')}/parts", f"{root.rstrip('/')}/folds"

    def _cells(self, below: int, fold_below: int) -> DataFrame | None:
        """All cells of the batches before ``below``, from the last fold before ``fold_below`` on."""
        fold = state.latest_version_before(self.spark, self.folds, fold_below)
        found = [] if fold is None else [(self.folds, fold)]
        found += [(self.parts, n) for n in state.committed_versions(self.spark, self.parts) if (-1 if fold is None else fold) < n < below]
        frames = [state.read_version(self.spark, folder, n, "cells") for folder, n in found]
        return merge_cells(reduce(DataFrame.unionByName, frames), self.keys, self.totals) if frames else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        use_utc(self.spark)
        state.write_version(self.count(batch), self.parts, batch_id, "cells")
        state.mark_committed(self.spark, self.parts, batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            # A repeated batch must not read the fold that it writes.
            state.write_version(self._cells(batch_id + 1, batch_id), self.folds, batch_id, "cells")
            state.mark_committed(self.spark, self.folds, batch_id)

    def start(self, records: DataFrame, checkpoint: str) -> StreamingQuery:
        """Take in all that the stream of distinct topic records has to offer now."""
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(availableNow=True).start()

    def cells(self) -> DataFrame | None:
        """The totals of all batches so far; None before the first one."""
        return self._cells(LAST, LAST)
