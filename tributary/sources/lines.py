"""Plain text files read as lines, in batch or as a stream of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_files(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row per line: ``file_name, line``; lines are not trimmed or dropped."""
    lines = spark.read.option("lineSep", line_sep).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def stream_line_files(spark: SparkSession, folder: str, line_sep: str = "\n", max_files_per_trigger: int | None = None) -> DataFrame:
    """New files landing in ``folder`` as a stream of lines.

    Finished files are recorded in the query's checkpoint, so a restarted
    query does not read them again.
    """
    reader = spark.readStream.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
