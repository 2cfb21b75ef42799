"""Current users joined with the home-city side file.

The left side is the synced user table (one row per user, ``user_id`` as
text); the right side is every row of the side file with its numeric
``user_id`` written as decimal text, so copies and second cities stay.  The
joins are plain equi-joins on ``user_id``; the planner broadcasts a side when
it is small and shuffles otherwise.  Outer joins give real nulls by default,
or a fill text such as ``"null"`` when asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.joins import broadcast_if_small, filled
from tributary.plans import users
from tributary.sources.tables import read_table


def current_users(spark: SparkSession, root: str) -> DataFrame:
    return users.user_table_sync(spark, root).select("user_id", "name")


def city_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_cities").select(
        F.col("user_id").cast("string").alias("user_id"), "city"
    )


def join_users_cities(
    left: DataFrame, right: DataFrame, how: str, fill: str | None = None
) -> DataFrame:
    """Users ⋈ cities on ``user_id``; the id comes from whichever side exists."""
    l, r = left.alias("l"), right.alias("r")
    joined = l.join(r, F.col("l.user_id") == F.col("r.user_id"), how)
    user_id = F.coalesce(F.col("l.user_id"), F.col("r.user_id")).alias("user_id")
    name = filled(F.col("l.name"), fill).alias("name")
    city = filled(F.col("r.city"), fill).alias("city")
    if how in ("inner", "left"):
        return joined.select(user_id, name, city)
    return joined.select(user_id, city, name)


def user_city_inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Current users paired with each of their side-file cities."""
    return join_users_cities(current_users(spark, root), city_rows(spark, root), "inner")


def user_city_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Every current user with its cities, users without a city kept with a null city."""
    return join_users_cities(current_users(spark, root), city_rows(spark, root), "left")


def user_city_right_join(spark: SparkSession, root: str) -> DataFrame:
    """Every side-file city row with its user's current name, null when the user never sent a record."""
    return join_users_cities(current_users(spark, root), city_rows(spark, root), "right")


def user_city_full_join(spark: SparkSession, root: str) -> DataFrame:
    """Users and cities matched where possible, unmatched rows of both sides kept."""
    return join_users_cities(current_users(spark, root), city_rows(spark, root), "full")


def city_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One city per user: the greatest non-null city; duplicate keys collapse."""
    return city_rows(spark, root).groupBy("user_id").agg(F.max("city").alias("city"))


def user_city_lookup_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every user record as ``userId,city`` from a side file shared with all tasks.

    The lookup is broadcast to every task when it is small enough, which is
    the file-distribution pattern; a side file too large for that falls back
    to a shuffle join with the same result.
    """
    rows = users.user_json_table(spark, root).where(F.col("user_id").isNotNull())
    lookup = broadcast_if_small(city_lookup(spark, root))
    joined = rows.join(lookup, "user_id", "left")
    line = F.concat(F.col("user_id"), F.lit(","), F.coalesce(F.col("city"), F.lit("null")))
    return joined.select("src_partition", "src_offset", line.alias("line"))
