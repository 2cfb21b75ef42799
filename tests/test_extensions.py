"""Caller-function jobs equal their built-in or brute-force equivalents."""

from tests.conftest import data_dir
from tributary.plans import extensions, text, ticks

ROOT = "sf0.001"


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_udf_map(spark):
    got = extensions.udf_map(spark, data_dir(ROOT)).collect()
    assert got and all(r.mapped == r.n + 1 and r.kept == (r.n % 2 == 0) for r in got)


def test_udtf_flat_map_equals_word_tokenizer(spark):
    cols = ["file_name", "line_no", "pos", "word"]
    assert rows(extensions.udtf_flat_map(spark, data_dir(ROOT)), *cols) == rows(text.tokenize_words(spark, data_dir(ROOT)), *cols)


def test_map_partition_equals_python_split(spark):
    lines = text.lines(spark, data_dir(ROOT)).collect()
    want = sorted((r.file_name, r.line_no, tok) for r in lines for tok in r.line.split())
    assert rows(extensions.map_partition(spark, data_dir(ROOT)), "file_name", "line_no", "token") == want


def test_udaf_window_reduce_equals_window_sum(spark):
    got = rows(extensions.udaf_window_reduce(spark, data_dir(ROOT)), "source_id", "window_start", "reduced")
    want = rows(ticks.tick_window_sum(spark, data_dir(ROOT)), "source_id", "window_start", "total")
    assert got == want
