"""File sinks: comma-separated text and one text file per task.

Writes fail when the target folder exists unless the caller passes another
``mode`` (for example ``"overwrite"``); the library never removes a folder it
was handed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Comma-separated lines without a header."""
    df.write.mode(mode).option("header", "false").csv(path)


def write_text_parts(df: DataFrame, path: str, parts: int | None = None, mode: str = "errorifexists") -> None:
    """One text file per task (per partition, or ``parts`` of them), ``\\n``-separated.

    The column must be a single string column.
    """
    if parts:
        df = df.repartition(parts)
    df.write.mode(mode).option("lineSep", "\n").text(path)
