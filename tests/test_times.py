from pyspark.sql import functions as F

from tributary.functions.times import format_epoch_ms, lenient_epoch_ms


def epoch(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "dt string")
    return [r[0] for r in df.select(lenient_epoch_ms(F.col("dt"))).collect()]


def ms_of(spark, text):
    return spark.sql(f"select unix_millis(timestamp'{text}')").first()[0]


def test_lenient_parse_accepts_unpadded_fields_and_trailing_text(spark):
    got = epoch(spark, ["2026-3-2 7:5:9", "2026-03-02 07:05:09.5", " 2026-03-02 07:05:09 ", "2026-03-02 \t07:05:09", "2026-03-02  07:05:09"])
    assert got == [ms_of(spark, "2026-03-02 07:05:09")] * 5


def test_lenient_parse_rolls_over(spark):
    got = epoch(spark, ["2026-02-30 00:00:00", "2026-13-01 00:00:00", "2026-03-01 24:00:00", "2026-03-00 00:00:00", "2026-00-10 00:00:61"])
    assert got == [
        ms_of(spark, "2026-03-02 00:00:00"),
        ms_of(spark, "2027-01-01 00:00:00"),
        ms_of(spark, "2026-03-02 00:00:00"),
        ms_of(spark, "2026-02-28 00:00:00"),
        ms_of(spark, "2025-12-10 00:01:01"),
    ]


def test_unreadable_times_are_zero(spark):
    bad = ["2026-03-02T07:05:09Z", "2026-03-02", "", None, "not-a-date", "2026/03/02 07:05:09", "1234567890-01-01 00:00:00", "9" * 40 + "-01-01 00:00:00"]
    assert epoch(spark, bad) == [0] * len(bad)


def test_long_fields_and_far_times_roll_over(spark):
    got = epoch(spark, ["10000-01-01 00:00:00", "0000000002026-03-02 00:00:00", "2026-2000001-01 00:00:00", "1970-01-01 00:00:123456789012", "2024-02-29 00:00:00"])
    year = 2026 + 2000000 // 12
    days = 365 * (year - 1) + (year - 1) // 4 - (year - 1) // 100 + (year - 1) // 400 - 719162
    september = sum((31, 29 if year % 4 == 0 and (year % 100 or year % 400 == 0) else 28, 31, 30, 31, 30, 31, 31))
    assert got == [253402300800000, ms_of(spark, "2026-03-02 00:00:00"), (days + september) * 86_400_000, 123456789012000, ms_of(spark, "2024-02-29 00:00:00")]


def test_times_written_in_full_follow_the_same_rules(spark):
    got = epoch(spark, ["2026-02-28 23:59:59", "2026-02-28 24:00:00", "2026-02-29 00:00:00", "2026-03-01 00:00:00\n", "1969-12-31 23:59:59", "0000-03-01 00:00:00", "1500-03-01 00:00:00"])
    march = ms_of(spark, "2026-03-01 00:00:00")
    assert got == [march - 1000, march, march, march, -1000, -719468 * 86_400_000, -171605 * 86_400_000]


def test_format_epoch_ms(spark):
    df = spark.createDataFrame([(-1,), (0,), (1772431258123,), (253402300800000,)], "ms bigint")
    rows = df.select(format_epoch_ms(F.col("ms")), format_epoch_ms(F.col("ms"), False)).collect()
    assert [tuple(r) for r in rows] == [
        ("1969-12-31 23:59:59.999", "1969-12-31 23:59:59"),
        ("1970-01-01 00:00:00.000", "1970-01-01 00:00:00"),
        ("2026-03-02 06:00:58.123", "2026-03-02 06:00:58"),
        (None, None),
    ]
