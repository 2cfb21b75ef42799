"""User records: an append-only table and a keyed table kept in step with it.

User messages carry ``userId, name, age, sex, createTime, updateTime``.  Fields
are read by exact name as text (a JSON number becomes its decimal text, so
``100123`` and ``"100123"`` are one user); the two times are integer epoch
milliseconds turned into timestamps.  The keyed table holds, per user, the
whole row of the user's last arriving record, even when that record carries an
older ``updateTime`` or null fields.  The strict variant applies a record only
when all six keys are present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.json_fields import integer_text, is_json_object, object_keys, with_text_fields
from tributary.functions.times import time_from_ms
from tributary.operators.ordering import numbered_per_key, previous_row_per_key
from tributary.operators.topn import top_n, top_n_per_group
from tributary.session import use_utc
from tributary.sources.tables import read_table
from tributary.sources.topics import ARRIVAL, RECORD_KEY, distinct_records

DECLARED = ["userId", "name", "age", "sex", "createTime", "updateTime"]
COLUMNS = ["user_id", "name", "age", "sex", "create_time", "update_time"]
USER_VIEW = "user_records"


def decode_users(records: DataFrame) -> DataFrame:
    """Decoded user fields plus ``is_object`` and the missing declared keys."""
    decoded = with_text_fields(
        records.select(*RECORD_KEY, "broker_ts", "value"),
        "value",
        DECLARED,
        ["user_id", "name", "age", "sex", "_create_ms", "_update_ms"],
    )
    keys = object_keys(F.col("value"))
    return decoded.select(
        *RECORD_KEY,
        "broker_ts",
        "value",
        is_json_object(F.col("value")).alias("is_object"),
        "user_id",
        "name",
        "age",
        "sex",
        time_from_ms(integer_text(F.col("_create_ms"))).alias("create_time"),
        time_from_ms(integer_text(F.col("_update_ms"))).alias("update_time"),
        F.filter(
            F.array(*[F.lit(k) for k in DECLARED]), lambda k: ~F.array_contains(keys, k)
        ).alias("missing"),
    )


def users(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return decode_users(distinct_records(read_table(spark, root, "user_msgs")))


def json_rows(spark: SparkSession, root: str) -> DataFrame:
    return users(spark, root).where(F.col("is_object"))


def latest_per_user(applied: DataFrame) -> DataFrame:
    """The whole row of each user's last record by arrival.

    ``max_by`` aggregates partially on the map side, so a user with a large
    share of the records costs one row per task before the shuffle.
    """
    row = F.struct(*COLUMNS)
    latest = applied.groupBy("user_id").agg(F.max_by(row, F.struct(*ARRIVAL)).alias("row"))
    return latest.select("row.*")


def applied_records(spark: SparkSession, root: str) -> DataFrame:
    return json_rows(spark, root).where(F.col("user_id").isNotNull())


def strict_status(spark: SparkSession, root: str) -> DataFrame:
    u = users(spark, root)
    reason = (
        F.when(F.col("value").isNull() | ~F.col("is_object"), "bad_json")
        .when(F.size("missing") > 0, "missing_field")
        .when(F.col("user_id").isNull(), "null_key")
    )
    return u.withColumn("reason", reason)


def with_prior(applied: DataFrame) -> DataFrame:
    """Each applied record with the user's row just before it (``prior_*``).

    Records are ordered per user in arrival-time slices, so a user with a
    large share of the records is spread over many tasks.
    """
    rows = applied.select(*RECORD_KEY, "broker_ts", *COLUMNS)
    p = previous_row_per_key(rows, "user_id", ARRIVAL, COLUMNS[1:])
    return p.withColumnRenamed("is_first", "is_insert")


VERSIONED = ["name", "age", "sex", "create_time"]


def history_points(applied: DataFrame) -> DataFrame:
    """One row per user and update time: the values that arrived last for it, and when (``arrival``)."""
    dated = applied.where(F.col("update_time").isNotNull())
    last = F.max_by(F.struct(*VERSIONED), F.struct(*ARRIVAL)).alias("r")
    points = dated.groupBy("user_id", "update_time").agg(last, F.max(F.struct(*ARRIVAL)).alias("arrival"))
    return points.select("user_id", "update_time", "r.*", "arrival")


def history_versions(points: DataFrame) -> DataFrame:
    """Each user's versions in order of update time, valid from one change to the next."""
    rows = previous_row_per_key(
        points.select("user_id", "update_time", *VERSIONED), "user_id", ["update_time"], VERSIONED, bucket_ms=60_000
    )
    changed = F.col("is_first")
    for c in VERSIONED:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prior_{c}"))
    starts = rows.where(changed).select("user_id", "update_time", *VERSIONED)
    versions = numbered_per_key(starts, "user_id", "update_time", "version_no", "valid_to")
    return versions.select("user_id", "version_no", F.col("update_time").alias("valid_from"), "valid_to", *VERSIONED)


# ---------------------------------------------------------------- queries


def user_json_table(spark: SparkSession, root: str) -> DataFrame:
    """The user topic as an append-only table of the six declared fields."""
    return json_rows(spark, root).select(*RECORD_KEY, "broker_ts", *COLUMNS)


def user_table_sync(spark: SparkSession, root: str) -> DataFrame:
    """One row per user: the whole row of the user's last arriving record."""
    return latest_per_user(applied_records(spark, root))


def user_table_sync_strict(spark: SparkSession, root: str) -> DataFrame:
    """As ``user_table_sync`` over records that carry all six declared keys."""
    return latest_per_user(strict_status(spark, root).where(F.col("reason").isNull()))


def user_sync_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records the strict sync refuses, with the reason and the missing keys."""
    s = strict_status(spark, root).where(F.col("reason").isNotNull())
    return s.select(
        *RECORD_KEY,
        "reason",
        F.when(F.col("reason") == "missing_field", F.col("missing"))
        .otherwise(F.array().cast("array<string>"))
        .alias("missing"),
        "value",
    )


def user_sql_projection(spark: SparkSession, root: str) -> DataFrame:
    """A SQL projection of the six user columns over the registered user table."""
    user_json_table(spark, root).createOrReplaceTempView(USER_VIEW)
    return spark.sql(
        f"SELECT user_id, name, age, sex, create_time, update_time FROM {USER_VIEW}"
    )


def user_record_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded record as an ``Info{...}`` log line; nulls print as null."""
    rows = json_rows(spark, root)
    line = F.format_string(
        "Info{userId=%s, name='%s', sex='%s', age=%s, createTime=%s, updateTime=%s}",
        "user_id",
        "name",
        "sex",
        "age",
        F.unix_millis("create_time"),
        F.unix_millis("update_time"),
    )
    return rows.select(*RECORD_KEY, line.alias("line"))


def user_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Per user, every name received, newest first.

    Lists are built with a partial ``collect_list`` and sorted by arrival.
    """
    rows = json_rows(spark, root).where(F.col("user_id").isNotNull() & F.col("name").isNotNull())
    hist = rows.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct(*ARRIVAL, "name")), asc=False).alias("h")
    )
    return hist.select("user_id", F.transform("h", lambda x: x["name"]).alias("names"))


def user_change_log(spark: SparkSession, root: str) -> DataFrame:
    """For each applied record: whether it inserted the user and what changed."""
    p = with_prior(applied_records(spark, root))
    changed = F.filter(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(F.col(f"prior_{c}")), F.lit(c))
                for c in COLUMNS[1:]
            ]
        ),
        lambda c: c.isNotNull(),
    )
    return p.select(
        *RECORD_KEY,
        "user_id",
        "is_insert",
        F.when(F.col("is_insert"), F.array().cast("array<string>")).otherwise(changed).alias("changed"),
    )


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each user with its validity interval, by update time and not by arrival."""
    return history_versions(history_points(applied_records(spark, root)))


def stale_update_detector(spark: SparkSession, root: str) -> DataFrame:
    """Applied records whose update time is older than the row they replaced."""
    p = with_prior(applied_records(spark, root))
    return p.where(F.col("update_time") < F.col("prior_update_time")).select(
        *RECORD_KEY,
        "user_id",
        "update_time",
        F.col("prior_update_time").alias("previous_update_time"),
    )


def first_user_records(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The first ``n`` records to arrive on the user topic, payload unchanged."""
    use_utc(spark)
    recs = distinct_records(read_table(spark, root, "user_msgs"))
    best = top_n(recs, [F.col(c) for c in ARRIVAL], n, "arrival_rank")
    return best.select("arrival_rank", *RECORD_KEY, "value")


def first_updates_per_user(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The first ``n`` records received for each user."""
    rows = json_rows(spark, root).where(F.col("user_id").isNotNull())
    best = top_n_per_group(rows, ["user_id"], [F.col(c) for c in ARRIVAL], n)
    return best.select("user_id", "rank", *RECORD_KEY, "update_time")


def top_user_records_sorted(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The first ``n`` records by creation time ascending, then name descending."""
    order = [
        F.col("create_time").asc_nulls_last(),
        F.col("name").desc_nulls_last(),
        *[F.col(c) for c in ARRIVAL],
    ]
    best = top_n(json_rows(spark, root), order, n)
    return best.select("rank", *RECORD_KEY, "user_id", "name", "create_time")
