"""Streaming jobs restarted from their checkpoints equal one batch run."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tributary.plans import ticks, topics, users
from tributary.sources.counters import counter_stream
from tributary.streaming import jobs
from tributary.streaming.table_sync import UserTableSync

ROOT = "sf0.001"


def stage_by_hour(spark, table, landing, first_half):
    """Copy a landed topic into ``landing``, one folder per arrival hour."""
    df = spark.read.parquet(os.path.join(data_dir(ROOT), f"{table}.parquet"))
    hours = sorted(r[0] for r in df.select(F.date_trunc("hour", "broker_ts").alias("h")).distinct().collect())
    half = len(hours) // 2
    chosen = hours[:half] if first_half else hours[half:]
    for h in chosen:
        part = df.where(F.date_trunc("hour", "broker_ts") == F.lit(h))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, h.strftime("%Y%m%dT%H")))


def run_twice(spark, table, tmp_path, start):
    landing = str(tmp_path / "landing")
    stage_by_hour(spark, table, landing, True)
    start(landing + "/*").awaitTermination()
    stage_by_hour(spark, table, landing, False)
    start(landing + "/*").awaitTermination()


def test_topic_records_stream(spark, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_twice(spark, "audit_msgs", tmp_path, lambda src: jobs.topic_records(spark, src, out, ckpt, 1))
    got = sorted(tuple(r) for r in jobs.ranked_records(spark, out).select("src_partition", "src_offset", "arrival_rank").collect())
    want = sorted(tuple(r) for r in topics.topic_records_once(spark, data_dir(ROOT)).select("src_partition", "src_offset", "arrival_rank").collect())
    assert got == want


def test_user_table_sync_stream(spark, tmp_path):
    sync = UserTableSync(spark, str(tmp_path / "table"), compact_every=2)
    ckpt = str(tmp_path / "ckpt")
    run_twice(spark, "user_msgs", tmp_path, lambda src: sync.start(src, ckpt, 1))
    got = sorted(tuple(r) for r in sync.table().collect())
    want = sorted(tuple(r) for r in users.user_table_sync(spark, data_dir(ROOT)).collect())
    assert got == want
    # Replaying the last batch leaves the table unchanged.
    batch = spark.read.parquet(os.path.join(data_dir(ROOT), "user_msgs.parquet"))
    sync.process(batch, 10_000)
    assert sorted(tuple(r) for r in sync.table().collect()) == want


def test_cleaning_keeps_the_last_dimension_when_a_load_fails(spark, tmp_path):
    """The envelope and the polls are made up for the test."""
    from tests.conftest import ts

    sent = {}
    polls = [spark.createDataFrame([(1, ts("2026-03-02 06:00:00.000"), area, "NO")], "poll_id long, polled_at timestamp, area string, countries string") for area in ("a", "b")]

    def fails():
        raise ConnectionError("made up for the test")

    value = '{"dt": "2026-03-02 06:01:00", "countryCode": "NO", "data": [{"k": 1}]}'
    batch = spark.createDataFrame([(0, 1, ts("2026-03-02 06:01:00.000"), value)], "src_partition int, src_offset bigint, broker_ts timestamp, value string")
    areas = []
    for number, load in ((0, lambda: polls[0]), (1, fails), (0, lambda: polls[1]), (1, lambda: polls[1]), (2, lambda: polls[1])):
        stream = jobs.CleaningStream(spark, load, str(tmp_path), record_writer=lambda records, n: sent.update({n: records.collect()}))
        stream.process(batch, number)
        areas.append(spark.read.parquet(f"{tmp_path}/records/batch={number:012d}").first().area)
    assert areas == ["a", "a", "a", "a", "b"]
    assert [r.key for n in range(3) for r in sent[n]] == ["0:1:0"] * 3


def test_counter_source_resumes_per_source(spark, tmp_path):
    ticks_path = os.path.join(data_dir(ROOT), "counter_ticks.parquet")
    all_ticks = spark.read.parquet(ticks_path)
    ids = sorted(r[0] for r in all_ticks.select("source_id").distinct().collect())
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # The first ticks of each source land first; the rest arrive after a stop.
    all_ticks.where(F.col("n") <= 10).write.parquet(os.path.join(landing, "first"))

    def run():
        q = (
            counter_stream(spark, landing, ids)
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", ckpt)
            .trigger(processingTime="0 seconds")
            .start()
        )
        q.processAllAvailable()
        q.stop()

    run()
    first = spark.read.parquet(out).count()
    all_ticks.where(F.col("n") > 10).write.parquet(os.path.join(landing, "rest"))
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in ticks.counter_source_read(spark, data_dir(ROOT)).collect())
    assert 0 < first < len(want)
    assert got == want


def stage_text_by_hour(spark, landing, first_half):
    df = spark.read.parquet(os.path.join(data_dir(ROOT), "text_lines.parquet"))
    hours = sorted(r[0] for r in df.select(F.date_trunc("hour", "arrived_at")).distinct().collect())
    half = len(hours) // 2
    for h in hours[:half] if first_half else hours[half:]:
        part = df.where(F.date_trunc("hour", "arrived_at") == F.lit(h))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, h.strftime("%Y%m%dT%H")))


def test_text_line_stream_reads_each_line_once(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    stage_text_by_hour(spark, landing, True)
    jobs.text_lines(spark, landing + "/*", out, ckpt, 1).awaitTermination()
    stage_text_by_hour(spark, landing, False)
    jobs.text_lines(spark, landing + "/*", out, ckpt, 1).awaitTermination()
    cols = ["file_name", "line_no", "line"]
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*cols).collect())
    want = sorted(tuple(r) for r in spark.read.parquet(os.path.join(data_dir(ROOT), "text_lines.parquet")).select(*cols).collect())
    assert got == want


def test_sql_projection_over_streaming_table(spark, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_twice(spark, "user_msgs", tmp_path, lambda src: jobs.user_sql_projection(spark, src, out, ckpt, 1))
    got = sorted(map(repr, (tuple(r) for r in spark.read.parquet(out).collect())))
    want = sorted(map(repr, (tuple(r) for r in users.user_sql_projection(spark, data_dir(ROOT)).collect())))
    assert got == want


def test_sliding_word_count_stream_emits_exact_closed_windows(spark, tmp_path):
    from tributary.plans import text

    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    df = spark.read.parquet(os.path.join(data_dir(ROOT), "text_lines.parquet"))
    slice_of = F.floor(F.unix_seconds("arrived_at") / 2)
    for (s,) in sorted(df.select(slice_of).distinct().collect()):
        df.where(slice_of == s).coalesce(1).write.parquet(os.path.join(landing, f"slice={s}"))
    jobs.sliding_word_counts(spark, landing + "/*", out, ckpt, lateness="1 second", max_files_per_trigger=1).awaitTermination()
    batch = {(r.window_start, r.word): r["count"] for r in text.sliding_word_count(spark, data_dir(ROOT)).collect()}
    got = spark.read.parquet(out).collect()
    assert got
    assert all(batch[(r.window_start, r.word)] == r["count"] for r in got)
