"""The user table kept in step with the user stream.

Each micro-batch is reduced to the last record per user (by arrival) and
written as a delta of its own, so a batch costs work in proportion to the
batch, not to the table.  Every ``compact_every`` batches the deltas are folded
into a new base; reading the table takes, per user, the row of the latest
arrival over the base and the deltas after it (merge on read).  Deltas and
bases are written per batch id with overwrite, so a retried or replayed batch
leaves the table unchanged.  With ``jdbc_target``, the current rows of the users
in a batch also go to a database table through a staged ``MERGE``, so a batch of
older records cannot replace a newer row there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.plans import users
from tributary.sinks import jdbc
from tributary.sources.topics import ARRIVAL, topic_stream
from tributary.streaming import state

ROW_SCHEMA = (
    "user_id string, name string, age string, sex string, create_time timestamp, "
    "update_time timestamp, _arrival struct<broker_ts: timestamp, src_partition: int, src_offset: bigint>"
)


class UserTableSync:
    def __init__(
        self,
        spark: SparkSession,
        table_root: str,
        strict: bool = False,
        jdbc_target: dict | None = None,
        compact_every: int = 10,
    ):
        self.spark = spark
        self.root = table_root.rstrip("/")
        self.deltas = f"{self.root}/deltas"
        self.bases = f"{self.root}/bases"
        self.strict = strict
        self.jdbc_target = jdbc_target
        self.compact_every = compact_every

    def applied(self, batch: DataFrame) -> DataFrame:
        decoded = users.decode_users(batch.distinct())
        ok = decoded.where(F.col("is_object") & F.col("user_id").isNotNull())
        if self.strict:
            ok = ok.where(F.size("missing") == 0)
        return ok

    @staticmethod
    def latest(rows: DataFrame) -> DataFrame:
        """Per user, the row with the greatest arrival."""
        return rows.groupBy("user_id").agg(
            F.max_by(F.struct(*users.COLUMNS[1:], "_arrival"), "_arrival").alias("r")
        ).select("user_id", "r.*")

    def _merged(self, below: int, only: DataFrame | None = None, base_below: int = 1 << 62) -> DataFrame:
        """The table as of all batches below ``below``, for all users or those in ``only``."""
        spark = self.spark
        base = state.latest_version_before(spark, self.bases, min(below, base_below))
        parts = [state.read_version(spark, self.bases, base, "rows")] if base is not None else []
        start = -1 if base is None else base
        parts += [
            state.read_version(spark, self.deltas, n, "rows")
            for n in state.committed_versions(spark, self.deltas)
            if start < n < below
        ]
        if not parts:
            return spark.createDataFrame([], ROW_SCHEMA)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        if only is not None:
            rows = rows.join(only.select("user_id"), "user_id", "left_semi")
        return self.latest(rows)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        users.use_utc(spark)
        rows = self.applied(batch).select(*users.COLUMNS, F.struct(*ARRIVAL).alias("_arrival"))
        delta = self.latest(rows)
        state.write_version(delta, self.deltas, batch_id, "rows")
        state.mark_committed(spark, self.deltas, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            # A repeated batch must not read the base that it writes.
            state.write_version(self._merged(batch_id + 1, base_below=batch_id), self.bases, batch_id, "rows")
            state.mark_committed(spark, self.bases, batch_id)
        if self.jdbc_target:
            written = state.read_version(spark, self.deltas, batch_id, "rows")
            current = self._merged(1 << 62, written)
            jdbc.upsert(spark, current.select(*users.COLUMNS), key="user_id", **self.jdbc_target)

    def start(self, source: str | DataFrame, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """``source`` is a landing folder or a stream of topic records."""
        stream = topic_stream(self.spark, source, max_files_per_trigger)
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def table(self) -> DataFrame:
        return self._merged(1 << 62).select(*users.COLUMNS)
