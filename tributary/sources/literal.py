"""Literal values supplied by the caller, as a table or as a finite stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def literal_stream(spark: SparkSession, rows: list[tuple], schema: str, folder: str) -> DataFrame:
    """The rows as a finite stream: staged as Parquet in ``folder`` and read as a
    streaming source; run the query with ``trigger(availableNow=True)``."""
    literal_table(spark, rows, schema).write.mode("errorifexists").parquet(os.path.join(folder, "part-0"))
    return spark.readStream.schema(schema).parquet(os.path.join(folder, "part-0"))
