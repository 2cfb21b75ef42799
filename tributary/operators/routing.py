"""Row-level routing: projections, filters, tags, partition rules and copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_rows(df: DataFrame, rules: dict[str, Column], tag_col: str = "tags") -> DataFrame:
    """Add an array of the names of all rules a row satisfies."""
    tags = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
        lambda t: t.isNotNull(),
    )
    return df.withColumn(tag_col, tags)


def select_tags(df: DataFrame, wanted: list[str], tag_col: str = "tags") -> DataFrame:
    """Rows carrying at least one of the ``wanted`` tags."""
    return df.where(F.arrays_overlap(F.col(tag_col), F.array(*[F.lit(t) for t in wanted])))


def place_by_rule(df: DataFrame, partition_id: Column, partitions: int) -> DataFrame:
    """Physically place each row in the partition its rule names.

    ``repartitionById`` sends a row to exactly the partition given by the
    expression, unlike ``repartition(n, expr)``, which hashes the value.
    """
    return df.repartitionById(partitions, partition_id)


def replicate(df: DataFrame, copies: int, copy_col: str = "consumer") -> DataFrame:
    """One copy of each row per consumer ``0 .. copies-1``."""
    return df.select(F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(copy_col), "*")


def connect(left: DataFrame, right: DataFrame, tag_col: str, left_tag: str, right_tag: str) -> DataFrame:
    """Union two differently typed streams, tagged by side; missing columns are null."""
    return left.withColumn(tag_col, F.lit(left_tag)).unionByName(
        right.withColumn(tag_col, F.lit(right_tag)), allowMissingColumns=True
    )
