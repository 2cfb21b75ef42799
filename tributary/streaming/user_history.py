"""A stored table of every user's versions, kept right when records arrive late.

A late record can split an interval or bring back a value that a version had
swallowed, so the table keeps every point in time beside the versions. A batch
writes its own points and, for the users it touches, their whole history; other
users' rows are not read again or rewritten. Reading takes each user's rows from
the last batch that touched the user. Every few batches all parts are folded
into one. Each part is written under its batch id, and only earlier parts are
read for it, so a repeated batch leaves the table as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators.joins import broadcast_if_small
from tributary.plans import users
from tributary.streaming import state

LAST = 1 << 62


class UserHistoryTable:
    def __init__(self, spark: SparkSession, root: str, compact_every: int = 10):
        self.spark = spark
        self.deltas = f"{root.rstrip('/')}/deltas"
        self.bases = f"{root.rstrip('/')}/bases"
        self.compact_every = compact_every

    def _parts(self, name: str, below: int, base_below: int = LAST) -> DataFrame | None:
        """The last base and the deltas after it that come before batch ``below``, with their batch."""
        base = state.latest_version_before(self.spark, self.bases, min(below, base_below))
        found = [] if base is None else [(self.bases, base)]
        found += [(self.deltas, n) for n in state.committed_versions(self.spark, self.deltas) if (-1 if base is None else base) < n < below]
        frames = [state.read_version(self.spark, root, n, name).withColumn("batch", F.lit(n)) for root, n in found]
        return reduce(DataFrame.unionByName, frames) if frames else None

    @staticmethod
    def _merge_points(points: DataFrame) -> DataFrame:
        """Of points with the same user and time, the one that arrived last."""
        last = F.max_by(F.struct(*users.VERSIONED, "arrival"), "arrival").alias("r")
        return points.groupBy("user_id", "update_time").agg(last).select("user_id", "update_time", "r.*")

    @staticmethod
    def _newest(history: DataFrame) -> DataFrame:
        """Each user's rows from the last batch that touched the user."""
        last = history.groupBy("user_id").agg(F.max("batch").alias("batch"))
        return history.join(last, ["user_id", "batch"]).drop("batch")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        users.use_utc(self.spark)
        decoded = users.decode_users(batch.distinct())
        fresh = users.history_points(decoded.where(F.col("is_object") & F.col("user_id").isNotNull()))
        state.write_version(fresh, self.deltas, batch_id, "points")
        points = fresh = state.read_version(self.spark, self.deltas, batch_id, "points")
        known = self._parts("points", batch_id)
        if known is not None:
            touched = broadcast_if_small(fresh.select("user_id").distinct())
            points = self._merge_points(known.drop("batch").join(touched, "user_id", "left_semi").unionByName(fresh))
        state.write_version(users.history_versions(points), self.deltas, batch_id, "history")
        state.mark_committed(self.spark, self.deltas, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            # A repeated batch must not read the base that it writes.
            points, history = (self._parts(name, batch_id + 1, base_below=batch_id) for name in ("points", "history"))
            state.write_version(self._merge_points(points), self.bases, batch_id, "points")
            state.write_version(self._newest(history), self.bases, batch_id, "history")
            state.mark_committed(self.spark, self.bases, batch_id)

    def start(self, records: DataFrame, checkpoint: str) -> StreamingQuery:
        """Take in all that the stream of topic records has to offer now."""
        return (
            records.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def table(self) -> DataFrame | None:
        """The versions of all users; None before the first batch."""
        history = self._parts("history", LAST)
        return None if history is None else self._newest(history)
