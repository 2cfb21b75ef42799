"""Watermark, allowed lateness and late output on a hand-made arrival trace."""

import random

from pyspark.sql import functions as F

from tributary.operators import lateness

BASE = 1584007200000  # 2020-03-12 10:00:00 UTC
A = ("s1", "AREA_US")
B = ("s2", "AREA_CT")

# (seq, seconds after 10:00:00, key); seq 8 carried an unreadable time and is
# left out before classification.
TRACE = [
    (1, 5, A), (2, 50, A), (3, 69, A), (4, 20, A), (5, 70, B), (6, 55, A),
    (7, 30, B), (9, 99, A), (10, 10, A), (11, 100, B), (12, 58, A), (13, 165, A),
]


def trace_frame(spark):
    rows = [
        (0, seq, BASE + seq * 1000, BASE + sec * 1000, key[0], key[1])
        for seq, sec, key in TRACE
    ]
    df = spark.createDataFrame(
        rows, "src_partition int, src_offset bigint, arrival_ms bigint, event_ms bigint, type string, area string"
    )
    return df.withColumn("broker_ts", F.timestamp_millis("arrival_ms")).drop("arrival_ms")


def classify(df, grace_ms=30_000, bucket_ms=1000):
    return lateness.classify_arrivals(
        df,
        time_ms="event_ms",
        arrival=["broker_ts", "src_partition", "src_offset"],
        window_ms=60_000,
        delay_ms=10_000,
        grace_ms=grace_ms,
        bucket_ms=bucket_ms,
    )


def test_trace_statuses(spark):
    got = {r.src_offset: r.status for r in classify(trace_frame(spark)).collect()}
    late = {6: "late_accepted", 7: "late_accepted", 10: "late_accepted", 12: "too_late"}
    assert got == {seq: late.get(seq, "on_time") for seq, _, _ in TRACE}


def test_trace_statuses_without_grace(spark):
    got = {r.src_offset: r.status for r in classify(trace_frame(spark), grace_ms=0).collect()}
    assert sorted(k for k, v in got.items() if v == "too_late") == [6, 7, 10, 12]


def test_trace_firings(spark):
    firings = lateness.pane_firings(
        classify(trace_frame(spark)), ["type", "area"], "event_ms", ["broker_ts", "src_partition", "src_offset"]
    )
    got = sorted(
        (r.type, (r.window_start_ms - BASE) // 1000, r.firing_no, r.kind, r["count"], (r.max_time_ms - BASE) // 1000)
        for r in firings.collect()
    )
    assert got == [
        ("s1", 0, 1, "on_time", 3, 50),
        ("s1", 0, 2, "late", 4, 55),
        ("s1", 0, 3, "late", 5, 55),
        ("s1", 60, 1, "on_time", 2, 99),
        ("s1", 120, 1, "end", 1, 165),
        ("s2", 0, 1, "late", 1, 30),
        ("s2", 60, 1, "on_time", 2, 100),
    ]


def test_final_panes_equal_last_firings(spark):
    c = classify(trace_frame(spark))
    final = {(r.type, r.window_start_ms): (r["count"], r.max_time_ms) for r in lateness.final_panes(c, ["type", "area"], "event_ms").collect()}
    assert final[("s1", BASE)] == (5, BASE + 55_000)
    assert final[("s2", BASE)] == (1, BASE + 30_000)


def model(rows, window_ms, delay_ms, grace_ms):
    """Row-by-row model: rows are (arrival order, event_ms)."""
    highest = None
    out = []
    for _, t in sorted(rows):
        wm = max(0, highest if highest is not None else 0) - delay_ms
        start = (t // window_ms) * window_ms
        last = start + window_ms - 1
        status = "on_time" if wm < last else ("late_accepted" if wm < last + grace_ms else "too_late")
        out.append((wm, status))
        highest = t if highest is None else max(highest, t)
    return out


def test_bucketed_watermark_matches_row_by_row_model(spark):
    rnd = random.Random(7)
    rows = []
    t = 1_700_000_000_000
    for i in range(3000):
        t += rnd.choice([0, 0, 5, 300, 2500])
        lag = rnd.choice([0, 0, 0, 2000, 9000, 45000, 120000])
        rows.append((i, t, t - lag))
    df = spark.createDataFrame(
        [(0, i, a, e, "k", "a") for i, a, e in rows],
        "src_partition int, src_offset bigint, arrival_ms bigint, event_ms bigint, type string, area string",
    ).withColumn("broker_ts", F.timestamp_millis("arrival_ms"))
    expected = model([(i, e) for i, _, e in rows], 60_000, 10_000, 30_000)
    for bucket_ms in (1, 10, 1000, 3_600_000):
        got = sorted(
            (r.src_offset, r.watermark_ms, r.status) for r in classify(df, bucket_ms=bucket_ms).collect()
        )
        assert [(w, s) for _, w, s in got] == expected


def test_rows_of_one_second_are_spread_over_tasks(spark):
    """A replay delivers everything within a second; no task may get more than its share."""
    rows = spark.range(20_000).select(
        F.timestamp_millis(F.lit(BASE) + F.col("id") % 1000).alias("broker_ts"), F.lit(0).alias("src_partition"),
        F.col("id").alias("src_offset"), (F.lit(BASE) - F.col("id")).alias("event_ms"),
    )
    sizes = [r["count"] for r in classify(rows, bucket_ms=lateness.BUCKET_MS).groupBy(lateness.BUCKET).count().collect()]
    assert len(sizes) == 100 and max(sizes) == 200
