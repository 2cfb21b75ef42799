from pyspark.sql import functions as F

from tributary.functions.text import split_keep_inner, whitespace_tokens, words


def apply(spark, fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    return [r[0] for r in df.select(fn(F.col("line"))).collect()]


def test_words_are_ascii_word_runs_lower_cased(spark):
    assert apply(spark, words, ["Café 你好 a_b1", "Hello, WORLD!! x9", "", "   "]) == [
        ["caf", "a_b1"],
        ["hello", "world", "x9"],
        [],
        [],
    ]


def test_whitespace_tokens_keep_leading_and_inner_empties(spark):
    assert apply(spark, whitespace_tokens, [" a  b  ", "", "  ", "a\tb\n", "\x0ba"]) == [
        ["", "a", "", "b"],
        [""],
        [],
        ["a", "b"],
        ["", "a"],
    ]


def test_split_keep_inner_drops_trailing_empties(spark):
    def on_commas(c):
        return split_keep_inner(c, ",")

    assert apply(spark, on_commas, ["US,CA,MX", "US,, CA", "", ",,", "A,B,,"]) == [
        ["US", "CA", "MX"],
        ["US", "", " CA"],
        [""],
        [],
        ["A", "B"],
    ]


def test_line_files_round_trip(spark, tmp_path):
    from tributary.sinks.files import write_text_parts
    from tributary.sources.lines import read_line_files

    # Lines made up for the test, including blank and padded ones.
    lines = ["seven boats left", "", "  ", " padded ", "tab\there", "one boat came back"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    write_text_parts(df, str(tmp_path / "out"), parts=2)
    back = read_line_files(spark, str(tmp_path / "out"))
    assert sorted(r.line for r in back.collect()) == sorted(lines)


def test_observed_line_count_equals_table_rows(spark, tmp_path):
    from tests.conftest import data_dir
    from tributary.plans import text

    root = data_dir("sf0.001")
    got = text.observe_line_count(spark, root, str(tmp_path / "lines")).first().line_count
    assert got == text.lines(spark, root).count()
    assert spark.read.option("lineSep", "\n").text(str(tmp_path / "lines")).count() == got
