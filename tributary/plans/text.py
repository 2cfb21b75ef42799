"""Jobs over landed text lines: tokenizing, counting and writing them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import whitespace_tokens, words
from tributary.session import scratch_path, use_utc
from tributary.sinks.files import write_csv, write_text_parts
from tributary.sources.tables import read_table

LINE_KEY = ["file_name", "line_no"]


def lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "text_lines")


def text_line_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with its file and position, unchanged."""
    return lines(spark, root).select("file_name", "line_no", "arrived_at", "line")


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case ``[a-z0-9_]+`` words of each line with their position."""
    return lines(spark, root).select(
        *LINE_KEY, F.posexplode(words(F.col("line"))).alias("pos", "word")
    ).withColumn("pos", F.col("pos").cast("int"))


def tokenize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Tokens split at each single whitespace character, empty ones kept."""
    return lines(spark, root).select(
        *LINE_KEY, F.posexplode(whitespace_tokens(F.col("line"))).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def count_words(text: DataFrame) -> DataFrame:
    """``word, count`` over a ``line`` column; counts combine on the map side."""
    return (
        text.select(F.explode(words(F.col("line"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lower-case word over all landed lines."""
    return count_words(lines(spark, root))


def word_count_to_csv(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write ``word,count`` lines without a header to ``out`` and read them back."""
    write_csv(word_count(spark, root), out)
    return spark.read.schema("word string, count bigint").csv(out)


def distinct_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Distinct whitespace tokens over all lines, lower-cased character by character.

    A sigma becomes the same letter wherever it stands in a word.
    """
    return (
        lines(spark, root)
        .select(F.explode(whitespace_tokens(F.lower(F.translate("line", "Σ", "σ")))).alias("token"))
        .distinct()
    )


def observe_line_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every line unchanged while counting them as a named job metric.

    The count is collected by the observation when the write finishes; Spark
    only merges metrics of successful task attempts, so retries do not count
    twice.
    """
    out = out or scratch_path(spark, "observed-lines")
    metric = Observation("line_count")
    observed = lines(spark, root).select("line").observe(metric, F.count(F.lit(1)).alias("line_count"))
    observed.write.mode("errorifexists").option("lineSep", "\n").text(out)
    total = metric.get["line_count"]
    return spark.range(1).select(F.lit(total).cast("bigint").alias("line_count"))


def sliding_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace tokens counted per 2 s window sliding by 1 s of arrival time."""
    tokens = lines(spark, root).select(
        "arrived_at", F.explode(whitespace_tokens(F.col("line"))).alias("word")
    )
    return sliding_counts(tokens, "arrived_at")


def sliding_counts(tokens: DataFrame, time_col: str) -> DataFrame:
    w = F.window(time_col, "2 seconds", "1 second")
    counted = tokens.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )


def write_line_parts(spark: SparkSession, root: str, out: str | None = None, parts: int | None = None) -> DataFrame:
    """Write all lines as one text file per task, then read the folder back."""
    out = out or scratch_path(spark, "line-parts")
    write_text_parts(lines(spark, root).select("line"), out, parts)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")
