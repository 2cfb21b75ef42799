"""Topic records archived by topic and hour, with a manifest of what each hour holds.

Each run writes its hours into a folder of its own. The manifest then says which
run holds an hour, so an hour that is archived again is replaced in one step and
never held twice, and readers see either the old or the new records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.plans import topics
from tributary.session import scratch_path
from tributary.streaming import state

HOUR = ["topic", "hour_start"]
LAST = 1 << 62


def manifest_of(records: DataFrame, payload_bytes) -> DataFrame:
    """Counts, bytes and offsets per topic, partition and hour of distinct records."""
    return records.groupBy("topic", "src_partition", "hour_start").agg(
        F.count("*").alias("records"),
        F.count_if(payload_bytes.isNull()).alias("null_payloads"),
        F.coalesce(F.sum(payload_bytes), F.lit(0)).cast("long").alias("payload_bytes"),
        F.min("src_offset").alias("first_offset"),
        F.max("src_offset").alias("last_offset"),
    )


class TopicArchive:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def archive(self, landed: DataFrame) -> None:
        """Store whole hours of landed rows, each record once; hours archived before are replaced.

        Raises an error, and leaves the archive as it was, if what was written
        differs from what landed.
        """
        last = state.latest_version_before(self.spark, self.root, LAST)
        run = 0 if last is None else last + 1
        rows = landed.withColumn("hour_start", F.date_trunc("hour", "broker_ts"))
        path = f"{state.version_path(self.root, run)}/records"
        hour = F.date_format("hour_start", "yyyy-MM-dd-HH").alias("hour")
        rows.distinct().select("*", hour).write.partitionBy("topic", "hour").mode("overwrite").parquet(path)
        written = manifest_of(self.spark.read.parquet(path), F.octet_length("value")).withColumn("run", F.lit(run))
        state.write_version(written, self.root, run, "written")
        written = state.read_version(self.spark, self.root, run, "written")
        narrow = rows.select(*HOUR, "src_partition", "src_offset", F.octet_length("value").alias("bytes")).distinct()
        expected = manifest_of(narrow, F.col("bytes"))
        if not expected.exceptAll(written.drop("run")).isEmpty() or not written.drop("run").exceptAll(expected).isEmpty():
            raise ValueError(f"the records in {path} differ from those that landed")
        if last is not None:
            kept = state.read_version(self.spark, self.root, last, "manifest").join(written.select(*HOUR).distinct(), HOUR, "left_anti")
            written = kept.unionByName(written)
        state.write_version(written, self.root, run, "manifest")
        state.mark_committed(self.spark, self.root, run)

    def manifest(self) -> DataFrame:
        """What the archive holds per topic, partition and hour."""
        last = state.latest_version_before(self.spark, self.root, LAST)
        return state.read_version(self.spark, self.root, last, "manifest").drop("run")

    def records(self) -> DataFrame:
        """All archived records."""
        last = state.latest_version_before(self.spark, self.root, LAST)
        hours = state.read_version(self.spark, self.root, last, "manifest").select(*HOUR, "run").distinct()
        runs = [r.run for r in hours.select("run").distinct().collect()]
        parts = [
            state.read_version(self.spark, self.root, run, "records").join(hours.where(F.col("run") == run), HOUR, "left_semi")
            for run in runs
        ]
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
        return found.select("topic", "src_partition", "src_offset", "broker_ts", "value")


def topic_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive the landed topics by topic and hour, and return the manifest."""
    archive = TopicArchive(spark, scratch_path(spark, "topic-archive"))
    archive.archive(topics.labelled(spark, root))
    return archive.manifest()
