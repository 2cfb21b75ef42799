"""Running a caller's own Python logic on Spark, batched through Arrow.

Built-in operators stay in column expressions; these helpers are for logic a
caller brings.  Each one keeps the work distributed:

* ``map_values``      one-to-one function or predicate, setup once per task
* ``flat_map``        zero or more output rows per input row (a Python UDTF)
* ``map_partitions``  a function over all rows of a partition
* ``reduce_groups``   a two-argument reduce folded over each group
* ``apply_groups``    a function given all rows of one group at once
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf

from tributary.session import ship_package


def python_parallelism(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def map_values(
    spark: SparkSession,
    fn: Callable,
    return_type: str,
    setup: Callable[[], object] | None = None,
) -> Callable[[Column], Column]:
    """A column function applying ``fn(value, state)`` to each value.

    ``setup()`` runs once per task (for example to open a connection) and its
    result is passed to every call; values arrive in Arrow batches.
    """
    ship_package(spark)

    @pandas_udf(return_type)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        state = setup() if setup else None
        for batch in batches:
            yield batch.map(lambda v: fn(v, state))

    return apply


def flat_map(
    spark: SparkSession,
    df: DataFrame,
    fn: Callable[[object], Iterable[tuple]],
    input_col: str,
    output_schema: str,
    keep: list[str],
    name: str = "flat_map_rows",
) -> DataFrame:
    """Rows of ``df`` joined laterally with the rows ``fn`` yields for ``input_col``."""
    ship_package(spark)

    class Rows:
        def eval(self, value):
            yield from fn(value)

    spark.udtf.register(name, udtf(Rows, returnType=output_schema, useArrow=True))
    view = f"_{name}_input"
    df.createOrReplaceTempView(view)
    kept = ", ".join(f"t.`{c}`" for c in keep)
    return spark.sql(f"SELECT {kept}, r.* FROM {view} t, LATERAL {name}(t.`{input_col}`) r")


def map_partitions(
    spark: SparkSession,
    df: DataFrame,
    fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
) -> DataFrame:
    """``fn`` over the Arrow batches of each partition (setup once per partition)."""
    ship_package(spark)
    return df.mapInPandas(fn, schema)


def reduce_groups(
    spark: SparkSession, fn: Callable[[object, object], object], return_type: str
) -> Callable[[Column], Column]:
    """An aggregate folding ``fn`` over the values of each group."""
    ship_package(spark)

    @pandas_udf(return_type)
    def fold(values: pd.Series) -> object:
        return functools.reduce(fn, values.tolist())

    return fold


def apply_groups(
    spark: SparkSession,
    df: DataFrame,
    keys: list[str],
    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """``fn(key, rows)`` for each group; one group must fit in a task's memory.

    Rows are hash-partitioned by the group keys and sorted within each
    partition, so a group's rows are contiguous; Arrow batches then carry many
    small groups at once instead of one group per call, and a group that
    crosses a batch boundary is carried into the next batch.
    """
    ship_package(spark)
    # An explicit partition count keeps adaptive execution from coalescing a
    # small shuffle into one Python task.
    clustered = df.repartition(python_parallelism(spark), *keys).sortWithinPartitions(*keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                continue
            last_key = tuple(batch.iloc[-1][k] for k in keys)
            at_last = pd.Series(True, index=batch.index)
            for name, value in zip(keys, last_key, strict=True):
                at_last &= batch[name].isna() if pd.isna(value) else batch[name] == value
            carry, ready = batch[at_last], batch[~at_last]
            outputs = [fn(k if isinstance(k, tuple) else (k,), g) for k, g in ready.groupby(keys, sort=False, dropna=False)]
            if outputs:
                yield pd.concat(outputs, ignore_index=True)
        if carry is not None and not carry.empty:
            yield pd.concat(
                [fn(k if isinstance(k, tuple) else (k,), g) for k, g in carry.groupby(keys, sort=False, dropna=False)],
                ignore_index=True,
            )

    return clustered.mapInPandas(run, schema)


def window_bounds(time_col: str, seconds: int) -> Column:
    return F.window(time_col, f"{seconds} seconds")
