"""The country-to-area dimension, read by periodic full polls.

Each poll lists ``(area, countries)`` rows, where ``countries`` is the
comma-separated text stored for the area.  A poll whose rows all have a null
area failed or was empty and is ignored; the previous snapshot stays in force.
A new snapshot version starts at the first usable poll and at every usable
poll whose content differs from the version in force.

The poll log holds one small set of rows per poll, so ordering polls in time
(one row per poll) is cheap.  The resulting tables are small dimensions that
event jobs broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.text import split_keep_inner
from tributary.operators.joins import broadcast_if_small


def snapshot_versions(polls: DataFrame) -> DataFrame:
    """``version_no, poll_id, valid_from, valid_to, areas, content`` per version.

    ``content`` is the sorted array of distinct ``(area, countries)`` pairs.
    """
    per_poll = polls.groupBy("poll_id").agg(
        F.min("polled_at").alias("polled_at"),
        F.array_sort(
            F.collect_set(F.when(F.col("area").isNotNull(), F.struct("area", "countries")))
        ).alias("content"),
    )
    usable = per_poll.where(F.size("content") > 0)
    in_time = Window.orderBy("polled_at", "poll_id")
    changes = usable.withColumn("previous", F.lag("content").over(in_time)).where(
        F.col("previous").isNull() | (F.col("previous") != F.col("content"))
    )
    return changes.select(
        F.row_number().over(in_time).cast("int").alias("version_no"),
        "poll_id",
        F.col("polled_at").alias("valid_from"),
        F.lead("polled_at").over(in_time).alias("valid_to"),
        F.size("content").cast("int").alias("areas"),
        "content",
    )


def invert_areas(versions: DataFrame) -> DataFrame:
    """``version_no, country, area``: one row per country listed in a version.

    Countries are split on every comma without trimming; when a country is
    listed under several areas the greatest area (by code point) wins.
    """
    pairs = versions.select("version_no", F.explode("content").alias("pair")).select(
        "version_no",
        F.col("pair.area").alias("area"),
        F.explode(split_keep_inner(F.col("pair.countries"), ",")).alias("country"),
    )
    return pairs.groupBy("version_no", "country").agg(F.max("area").alias("area"))


def version_in_force(
    events: DataFrame, versions: DataFrame, at: str, last_event_at, bucket_seconds: int = 3600
) -> DataFrame:
    """Attach ``version_no``: the last version with ``valid_from <= at``.

    An as-of lookup as an equi-join: each version is listed under every time
    bucket its validity interval touches, and each event joins the rows of its
    own bucket, of which exactly one interval holds it.  The bucket table has
    one row per (version, bucket), bounded by the time span covered and the
    number of versions, not by the event volume; it is broadcast while it is small.
    ``last_event_at`` is a column (for example a scalar subquery) giving the
    latest event time, which bounds the open interval of the last version.
    """

    def bucket(ts):
        return F.floor(F.unix_seconds(ts) / bucket_seconds).cast("bigint")

    spans = versions.select(
        "version_no",
        "valid_from",
        "valid_to",
        F.explode(
            F.sequence(
                bucket(F.col("valid_from")),
                F.greatest(
                    bucket(F.col("valid_from")),
                    bucket(F.coalesce(F.col("valid_to"), last_event_at)),
                ),
            )
        ).alias("_bucket"),
    )
    keyed = events.withColumn("_bucket", bucket(F.col(at)))
    cond = (
        (keyed["_bucket"] == spans["_bucket"])
        & (spans["valid_from"] <= keyed[at])
        & (spans["valid_to"].isNull() | (keyed[at] < spans["valid_to"]))
    )
    return keyed.join(broadcast_if_small(spans), cond, "left").select(
        *[keyed[c] for c in events.columns], spans["version_no"]
    )
