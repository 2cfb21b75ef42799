"""Landed message-queue records.

Each landed row is one message copied from a topic with its partition, offset
and broker time.  A record is identified by ``(src_partition, src_offset)``;
rows landed twice for the same record are identical copies and count once.
Arrival order is ``(broker_ts, src_partition, src_offset)``, which has no ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_KEY = ["src_partition", "src_offset"]
ARRIVAL = ["broker_ts", "src_partition", "src_offset"]

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def distinct_records(landed: DataFrame, *cluster_by: str) -> DataFrame:
    """One row per record: repeated landings of a (partition, offset) collapse.

    Copies of a record are identical rows, so a whole-row ``distinct`` is the
    same as keeping one row per ``(src_partition, src_offset)``; it runs as a
    hash aggregation with a map-side partial step.  The same holds for any
    columns derived from a record alone, so callers may parse first and
    de-duplicate the narrow result.

    When ``cluster_by`` names columns that are equal for all copies of a record
    (such as an arrival-time bucket), rows are hash-partitioned on them first;
    the de-duplication then runs inside that partitioning and a later operator
    clustered on the same columns needs no second shuffle.
    """
    if cluster_by:
        landed = landed.repartition(*cluster_by)
    return landed.distinct()


def arrival_order(prefix: str = "") -> list[Column]:
    return [F.col(prefix + c).asc() for c in ARRIVAL]


def read_topic_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, dedupe: bool = True
) -> DataFrame:
    """Landed topic files in ``folder`` as a stream of distinct records.

    Offsets of consumed files live in the query's checkpoint, so a restarted
    query resumes after the last file it finished.  Files may come in any order
    and hold records of any age, so no watermark discards records; the
    de-duplication state therefore keeps one key per record.  With
    ``dedupe=False`` the landed rows are returned as they are, for sources
    without copies and for callers that set their own watermark.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    if not dedupe:
        return stream
    return stream.dropDuplicates(RECORD_KEY)


def topic_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of distinct records from a landing folder, or from any stream of topic records."""
    if isinstance(source, DataFrame):
        return source.dropDuplicates([c for c in source.columns if c not in ("broker_ts", "value")])
    return read_topic_stream(spark, source, max_files_per_trigger)


def read_kafka_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """A Kafka topic in the landed-record shape (value as text, key ignored).

    Consumed offsets are kept in the streaming checkpoint, not in a consumer
    group.  Needs the Spark Kafka connector on the class path.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("value"),
    )
