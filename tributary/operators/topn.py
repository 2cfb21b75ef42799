"""First-N and top-N, globally and per group.

Per-group limits use ``row_number() <= n``; Spark plans that with a partial
per-task group limit before the shuffle (``WindowGroupLimit``), so a key that
holds a large share of the rows sends only ``n`` rows per task.  Global limits
use ``orderBy(...).limit(n)``, which keeps the best ``n`` rows per task and
merges them in one small final step.  Every ordering ends in a unique
tie-breaker so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order``, numbered 1..n in ``rank_col``."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= n)
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )
