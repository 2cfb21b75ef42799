"""The cleaning stream over all envelopes, with polls that come in between its batches, beside one batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.plans import cleaning
from tributary.session import scratch_path
from tributary.sources.tables import read_table
from tributary.streaming.jobs import CleaningStream
from tributary.streaming.landing import land_in_slices

def clean_in_batches(spark: SparkSession, root: str, batches: int = 3) -> DataFrame:
    """Each item that the stream or the batch job gives, and whether both agree on its area and record.

    Envelopes land in slices of arrival time. The stream starts with the polls
    of its first slice only, and again for each further one.
    """
    envelopes = cleaning.all_envelopes(spark, root)
    polls = read_table(spark, root, "region_polls")
    folder = scratch_path(spark, "refreshed-cleaning")
    for stream, part in land_in_slices(envelopes, "broker_ts", batches, f"{folder}/landing"):
        last = part.agg(F.max("broker_ts")).first()[0]
        known = polls.where(F.col("polled_at") <= F.lit(last))
        job = CleaningStream(spark, lambda known=known: known, f"{folder}/out", cleaning.IDENTITY)
        job.start(stream, f"{folder}/checkpoint").awaitTermination()

    item = [*cleaning.IDENTITY, "item_index"]
    accepted = cleaning.decode_envelopes(envelopes.distinct(), cleaning.IDENTITY).where(F.col("reason").isNull())
    tagged = cleaning.tag_areas(accepted, cleaning.region_versions(spark, root), envelopes.select(F.max("broker_ts")).scalar())
    at_once = cleaning.flatten(tagged).select(
        *item, F.struct("area", cleaning.record_json(F.col("item"), F.col("area"), F.col("dt")).alias("record")).alias("batch")
    )
    streamed = spark.read.parquet(f"{folder}/out/records").select(
        *item, F.struct("area", F.col("value").alias("record")).alias("stream")
    )
    return streamed.join(at_once, item, "full").select(
        *item,
        "stream.area",
        "stream.record",
        (F.col("stream").isNotNull() & F.col("batch").isNotNull() & F.col("stream").eqNullSafe(F.col("batch"))).alias("matches"),
    )
