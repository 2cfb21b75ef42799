"""Routing of counter ticks: partition rules, tags, copies and stream unions."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tributary.operators import routing
from tributary.plans import ticks
from tributary.streaming import jobs

ROOT = "sf0.001"


def test_parity_rule_places_rows_physically(spark):
    df = ticks.tick_parity_partitions(spark, data_dir(ROOT))
    placed = df.select("partition_id", F.spark_partition_id().alias("pid")).distinct().collect()
    assert sorted((r.partition_id, r.pid) for r in placed) == [(0, 0), (1, 1)]


def test_tags_select_one_or_several(spark):
    tagged = routing.tag_rows(
        ticks.counter_source_read(spark, data_dir(ROOT)),
        {"even": ticks.even(F.col("n")), "odd": ~ticks.even(F.col("n"))},
    )
    even = routing.select_tags(tagged, ["even"]).select("source_id", "n")
    both = routing.select_tags(tagged, ["even", "odd"]).select("source_id", "n")
    assert sorted(map(tuple, even.collect())) == sorted(
        map(tuple, ticks.tick_even_filter(spark, data_dir(ROOT)).select("source_id", "n").collect())
    )
    assert both.count() == ticks.counter_source_read(spark, data_dir(ROOT)).count()


def test_replicated_sums(spark):
    rep = ticks.tick_replicate(spark, data_dir(ROOT))
    total = ticks.counter_source_read(spark, data_dir(ROOT)).agg(F.sum("n")).first()[0]
    sums = {r.consumer: r.s for r in rep.groupBy("consumer").agg(F.sum("n").alias("s")).collect()}
    assert sums == {0: total, 1: total, 2: total, 3: total}


def test_streaming_union_keeps_every_row(spark, tmp_path):
    src = spark.read.parquet(os.path.join(data_dir(ROOT), "counter_ticks.parquet"))
    even_dir, odd_dir = str(tmp_path / "even"), str(tmp_path / "odd")
    src.where(F.pmod("source_id", F.lit(2)) == 0).write.parquet(even_dir)
    src.where(F.pmod("source_id", F.lit(2)) == 1).write.parquet(odd_dir)
    out = str(tmp_path / "out")
    jobs.union_tick_streams(spark, even_dir, odd_dir, out, str(tmp_path / "ckpt")).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == sorted(map(tuple, ticks.union_tick_streams(spark, data_dir(ROOT)).collect()))


def test_grid_totals_cover_the_grid_and_match_the_report(spark):
    from tributary.plans import audit, topics

    root = data_dir(ROOT)
    totals = {(r.area, r.type): (r.events, r.windows) for r in topics.audit_grid_totals(spark, root).collect()}
    grid = {(r.area, r.type) for r in topics.area_type_grid(spark, root).collect()}
    assert set(totals) == grid
    brute = {}
    for r in audit.audit_minute_report(spark, root).collect():
        e, w = brute.get((r.area, r.type), (0, 0))
        brute[(r.area, r.type)] = (e + r["count"], w + 1)
    assert all(totals[c] == brute.get(c, (0, 0)) for c in grid)
