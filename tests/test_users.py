"""User table sync rules on small made-up user records."""

import json

from tributary.plans import users
from tests.conftest import ts, write_landed


def rec(**fields):
    return json.dumps(fields)


def setup_tables(spark, root):
    rows = [
        (0, 1, ts("2026-03-02 06:00:01.000"), rec(userId=1, name="ann", age=20, sex="F", createTime=1000, updateTime=5000)),
        (0, 2, ts("2026-03-02 06:00:02.000"), rec(userId="1", name="anna", age="21", sex="F", createTime=1000, updateTime=4000)),
        (1, 1, ts("2026-03-02 06:00:03.000"), rec(userId=2, name="bo", age=None, sex="M", createTime=2000, updateTime=2000)),
        (1, 2, ts("2026-03-02 06:00:04.000"), rec(userId=2, name=None, age=30, sex="M", createTime=2000, updateTime=3000)),
        (1, 3, ts("2026-03-02 06:00:05.000"), rec(userId=3, name="cy", age=40, sex="M", createTime=3000)),
        (1, 4, ts("2026-03-02 06:00:06.000"), rec(userId=None, name="x", age=1, sex="M", createTime=1, updateTime=1)),
        (1, 5, ts("2026-03-02 06:00:07.000"), "userId=1"),
        (1, 5, ts("2026-03-02 06:00:07.000"), "userId=1"),
        (1, 6, ts("2026-03-02 06:00:08.000"), None),
    ]
    write_landed(spark, root, "user_msgs", rows)


def test_last_arrival_wins_whole_row(spark, tmp_path):
    root = str(tmp_path)
    setup_tables(spark, root)
    got = {r.user_id: (r.name, r.age, r.update_time is None) for r in users.user_table_sync(spark, root).collect()}
    assert got == {"1": ("anna", "21", False), "2": (None, "30", False), "3": ("cy", "40", True)}


def test_strict_sync_and_rejects(spark, tmp_path):
    root = str(tmp_path)
    setup_tables(spark, root)
    strict = {r.user_id for r in users.user_table_sync_strict(spark, root).collect()}
    assert strict == {"1", "2"}
    rejects = {(r.src_partition, r.src_offset): (r.reason, list(r.missing)) for r in users.user_sync_rejects(spark, root).collect()}
    assert rejects == {
        (1, 3): ("missing_field", ["updateTime"]),
        (1, 4): ("null_key", []),
        (1, 5): ("bad_json", []),
        (1, 6): ("bad_json", []),
    }


def test_change_log_and_stale_updates(spark, tmp_path):
    root = str(tmp_path)
    setup_tables(spark, root)
    log = {(r.src_partition, r.src_offset): (r.is_insert, list(r.changed)) for r in users.user_change_log(spark, root).collect()}
    assert log[(0, 1)] == (True, [])
    assert log[(0, 2)] == (False, ["name", "age", "update_time"])
    assert log[(1, 2)] == (False, ["name", "age", "update_time"])
    stale = [(r.user_id, r.src_offset) for r in users.stale_update_detector(spark, root).collect()]
    assert stale == [("1", 2)]


def test_record_lines_print_nulls(spark, tmp_path):
    root = str(tmp_path)
    setup_tables(spark, root)
    lines = {(r.src_partition, r.src_offset): r.line for r in users.user_record_lines(spark, root).collect()}
    assert lines[(1, 1)] == "Info{userId=2, name='bo', sex='M', age=null, createTime=2000, updateTime=2000}"
