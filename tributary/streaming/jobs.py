"""Smaller streaming jobs: topic records, text lines, word windows, SQL, cleaning.

Every query takes a checkpoint folder; a stopped query restarted on the same
folder resumes after the last committed batch, and file sinks commit each
batch exactly once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.text import whitespace_tokens
from tributary.functions.times import time_from_ms
from tributary.operators.ordering import global_row_number
from tributary.plans import cleaning, text, users
from tributary.sources import dimension
from tributary.sources.topics import ARRIVAL, RECORD_KEY, read_topic_stream, topic_stream
from tributary.streaming import state

log = logging.getLogger(__name__)

TEXT_LINE_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"


def _to_files(df: DataFrame, out: str, checkpoint: str, mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )


def topic_records(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger=None) -> StreamingQuery:
    """Each record of a landed topic once, appended to ``out``."""
    return _to_files(read_topic_stream(spark, landing, max_files_per_trigger), out, checkpoint)


def ranked_records(spark: SparkSession, out: str) -> DataFrame:
    """The records written by ``topic_records``, numbered by arrival."""
    recs = spark.read.parquet(out)
    return global_row_number(recs, ARRIVAL).select(*RECORD_KEY, "broker_ts", "value", "arrival_rank")


def text_line_stream(spark: SparkSession, landing: str, max_files_per_trigger=None) -> DataFrame:
    """Landed text-line records (file, line number, arrival time, line) as a stream."""
    reader = spark.readStream.schema(TEXT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def raw_line_stream(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """Plain text files in ``folder`` as a stream of ``(file_name, line)``."""
    from tributary.sources.lines import stream_line_files

    return stream_line_files(spark, folder, line_sep)


def text_lines(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger=None) -> StreamingQuery:
    return _to_files(text_line_stream(spark, landing, max_files_per_trigger), out, checkpoint)


def sliding_word_counts(
    spark: SparkSession, landing: str, out: str, checkpoint: str, lateness: str = "10 seconds", max_files_per_trigger=None
) -> StreamingQuery:
    """Whitespace tokens per 2 s window sliding by 1 s of arrival time.

    Windows are written once the watermark on arrival time passes them.
    """
    tokens = (
        text_line_stream(spark, landing, max_files_per_trigger)
        .withWatermark("arrived_at", lateness)
        .select("arrived_at", F.explode(whitespace_tokens(F.col("line"))).alias("word"))
    )
    return _to_files(text.sliding_counts(tokens, "arrived_at"), out, checkpoint)


def user_sql_projection(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger=None) -> StreamingQuery:
    """SQL over the user topic registered as a streaming table, in append mode."""
    decoded = users.decode_users(read_topic_stream(spark, landing, max_files_per_trigger))
    decoded.where(F.col("is_object")).select(*RECORD_KEY, "broker_ts", *users.COLUMNS).createOrReplaceTempView(
        users.USER_VIEW
    )
    projected = spark.sql(f"SELECT user_id, name, age, sex, create_time, update_time FROM {users.USER_VIEW}")
    return _to_files(projected, out, checkpoint)


class CleaningStream:
    """Cleaned records per micro-batch, with a dimension that is read again for every batch.

    ``load_polls()`` returns the poll log as it is when the batch runs, so new
    polls are picked up between batches. The snapshots that a batch uses are
    stored under its batch id: a repeated batch uses the same ones, and a batch
    whose load fails uses those of the batch before. Each envelope gets the area
    in force when it arrived, none before the first usable poll.

    Output rows have the shape of topic records: a key from the record's identity
    and the item's index, and the cleaned record as value. They are written per
    batch id with overwrite, and go to ``record_writer(records, batch_id)`` if
    there is one, for example to send them on with ``sinks.kafka.write_topic``.
    Unusable envelopes are kept apart with a reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_polls: Callable[[], DataFrame],
        out: str,
        identity: Sequence[str] = RECORD_KEY,
        record_writer: Callable[[DataFrame, int], None] | None = None,
    ):
        self.spark = spark
        self.load_polls = load_polls
        self.out = out.rstrip("/")
        self.identity = list(identity)
        self.record_writer = record_writer

    def _versions(self, batch_id: int) -> DataFrame:
        """The dimension snapshots for a batch: stored ones if it is repeated, else new, else the last good ones."""
        root = f"{self.out}/dimension"
        if batch_id not in state.committed_versions(self.spark, root):
            try:
                state.write_version(dimension.snapshot_versions(self.load_polls()), root, batch_id, "versions")
            except Exception:
                last = state.latest_version_before(self.spark, root, batch_id)
                if last is None:
                    raise
                log.warning("the dimension could not be read; batch %d keeps the last one", batch_id, exc_info=True)
                state.write_version(state.read_version(self.spark, root, last, "versions"), root, batch_id, "versions")
            state.mark_committed(self.spark, root, batch_id)
        return state.read_version(self.spark, root, batch_id, "versions")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        cleaning.use_utc(spark)
        versions = self._versions(batch_id)
        env = cleaning.decode_envelopes(batch.distinct(), self.identity).persist()
        try:
            env.where(F.col("reason").isNotNull()).select(*self.identity, "reason", "value").write.mode(
                "overwrite"
            ).parquet(f"{self.out}/rejects/batch={batch_id:012d}")
            accepted = env.where(F.col("reason").isNull())
            items = cleaning.flatten(cleaning.tag_areas(accepted, versions, accepted.select(F.max("broker_ts")).scalar()))
            records = items.select(
                F.concat_ws(":", *(F.col(c).cast("string") for c in [*self.identity, "item_index"])).alias("key"),
                cleaning.record_json(F.col("item"), F.col("area"), F.col("dt")).alias("value"),
                *self.identity,
                "item_index",
                "area",
            )
            path = f"{self.out}/records/batch={batch_id:012d}"
            records.write.mode("overwrite").parquet(path)
            if self.record_writer:
                self.record_writer(spark.read.parquet(path).select("key", "value"), batch_id)
        finally:
            env.unpersist()

    def start(self, source: str | DataFrame, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """``source`` is a landing folder or a stream of topic records."""
        return (
            topic_stream(self.spark, source, max_files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


TICK_SCHEMA = "source_id int, n bigint, emitted_at timestamp"


def tick_stream(spark: SparkSession, landing: str, max_files_per_trigger=None) -> DataFrame:
    reader = spark.readStream.schema(TICK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def union_tick_streams(spark: SparkSession, even_landing: str, odd_landing: str, out: str, checkpoint: str) -> StreamingQuery:
    """Two tick streams merged into one; every row of both is kept."""
    merged = tick_stream(spark, even_landing).unionByName(tick_stream(spark, odd_landing))
    return _to_files(merged, out, checkpoint)


def connect_audit_user_streams(spark: SparkSession, audit_landing: str, user_landing: str, out: str, checkpoint: str) -> StreamingQuery:
    """Audit events and user records, each with its own mapper, as one tagged stream."""
    from tributary.operators import routing
    from tributary.plans import audit

    a = audit.decode_audit(read_topic_stream(spark, audit_landing))
    a = a.where(F.col("is_object") & F.col("dt").isNotNull()).select(*RECORD_KEY, F.col("type").alias("audit_type"))
    u = users.decode_users(read_topic_stream(spark, user_landing))
    u = u.where(F.col("is_object")).select(*RECORD_KEY, "user_id")
    tagged = routing.connect(a, u, "side", "audit", "user").select("side", *RECORD_KEY, "audit_type", "user_id")
    return _to_files(tagged, out, checkpoint)


KEYED_LINE_SCHEMA = "line_id bigint, arrived_at timestamp, line string"


def keyed_span_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger=None) -> StreamingQuery:
    """Per key and 3-second event-time window: count, earliest and latest time.

    Spark's 10 s watermark closes a window in append mode; rows behind it are
    discarded.  Spark advances the watermark between micro-batches, so within
    one batch it can keep a row the row-by-row rule would discard.
    """
    from tributary.plans import keyed

    reader = spark.readStream.schema(KEYED_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing)
    key, ms, ok = keyed.parse_key_millis(F.col("line"))
    rows = raw.select(key.alias("key"), ms.alias("ms"), ok.alias("ok")).where("ok")
    timed = rows.withColumn("event_time", time_from_ms(F.col("ms"))).withWatermark("event_time", "10 seconds")
    spans = timed.groupBy("key", F.window("event_time", "3 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("ms").alias("earliest_ms"), F.max("ms").alias("latest_ms")
    )
    return _to_files(
        spans.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "row_count", "earliest_ms", "latest_ms"),
        out,
        checkpoint,
    )
