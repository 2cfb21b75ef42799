"""One odd record must not end a job or change the others. All records are made up for the test."""

import json

from pyspark.sql import functions as F

from tests.conftest import ts, write_landed
from tributary.functions.json_fields import drop_null_members, is_json_object, number_text
from tributary.plans import audit, users
from tributary.sources.topics import read_topic_stream


def test_long_string_in_an_array(spark):
    long = "x" * 1_000_000
    record = json.dumps({"list": ["a", long], "none": None, "b": 1}, separators=(",", ":"))
    got = spark.createDataFrame([(record,)], "r string").select(drop_null_members(F.col("r"))).first()[0]
    assert json.loads(got) == {"list": ["a", long], "b": 1}


def test_only_one_whole_json_object_counts(spark):
    texts = {
        '{"a": 1}': True,
        ' {} ': True,
        '{"a": 1, "a": 2}': True,
        '{"a": [1, {"b": null}]}': True,
        '{"a": 1} trailing': False,
        '{"a": 1}, {"a": 2}': False,
        '{"a": 1}]': False,
        "{'a': 1}": False,
        '{"a": NaN}': False,
        '{"a": 1': False,
        "[{}]": False,
        "5": False,
        "null": False,
        "": False,
        None: False,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object(F.col("t"))).collect()
    assert {r[0]: r[1] for r in rows} == texts


def test_user_time_out_of_range_is_null(spark, tmp_path):
    def user(key, created):
        return json.dumps({"userId": key, "name": "n", "age": 1, "sex": "F", "createTime": created, "updateTime": 0})

    at = ts("2026-03-02 06:00:00.000")
    write_landed(spark, str(tmp_path), "user_msgs", [(0, 1, at, user(1, 1772431258123000000)), (0, 2, at, user(2, 1000))])
    got = {r.user_id: r.create_time is None for r in users.user_table_sync(spark, str(tmp_path)).collect()}
    assert got == {"1": True, "2": False}


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["1.50", "-2e1", "NaN", "Infinity", "5d", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(number_text(F.col("t"))).collect()
    assert [r[0] for r in rows] == [1.5, -20.0, None, None, None, None, None]


def test_topic_stream_keeps_old_records_that_come_late(spark, tmp_path):
    landed = tmp_path / "landed"
    for hour, offset in (("11", 1), ("06", 2), ("06", 2)):
        row = [(0, offset, ts(f"2026-03-02 {hour}:00:00.000"), "{}")]
        spark.createDataFrame(row, "src_partition int, src_offset bigint, broker_ts timestamp, value string").coalesce(1).write.mode("append").parquet(str(landed))
    query = (
        read_topic_stream(spark, str(landed), max_files_per_trigger=1)
        .writeStream.format("parquet")
        .option("path", str(tmp_path / "out"))
        .option("checkpointLocation", str(tmp_path / "state"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sorted(r.src_offset for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 2]


def test_strings_that_look_like_null_members_stay(spark):
    values = {"a": ["x,", ":null,b", '{"k":null}', "q\\"], "b": {"c": None, "d": None}, "e": None, ",f": '":null,'}
    text = json.dumps(values, separators=(",", ":"))
    got = spark.createDataFrame([(text,)], "r string").select(drop_null_members(F.col("r"))).first()[0]
    assert json.loads(got) == {"a": values["a"], "b": {}, ",f": values[",f"]}


def test_malformed_numbers_do_not_become_readable(spark):
    at = ts("2026-03-02 06:00:00.000")
    rows = [(0, i, at, f'{{"a": 1.5, "type": {bad}, "dt": "x"}}') for i, bad in enumerate(["01.5", "1.", "--1.5", "1.5.2"])]
    records = spark.createDataFrame(rows, "src_partition int, src_offset bigint, broker_ts timestamp, value string")
    assert {(r.is_object, r.dt) for r in audit.decode_audit(records).collect()} == {(False, None)}
