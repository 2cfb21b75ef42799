"""The stored history after batches in any order equals the history of all records at once."""

import json

from pyspark.sql import functions as F

from tests.conftest import data_dir, ts
from tributary.plans import users
from tributary.streaming.table_sync import UserTableSync
from tributary.streaming.user_history import UserHistoryTable

LANDED = "src_partition int, src_offset bigint, broker_ts timestamp, value string"


def rows(frame):
    return sorted((tuple(map(str, r)) for r in frame.collect()))


def test_late_records_split_intervals(spark, tmp_path):
    """The records are made up for the test: user 1 is called a at 1 s and 3 s, and late ones say b at 2 s and c at 1 s."""

    def record(offset, second, name):
        value = {"userId": 1, "name": name, "updateTime": second * 1000}
        return 0, offset, ts(f"2026-03-02 06:00:{offset:02d}.000"), json.dumps(value)

    table = UserHistoryTable(spark, str(tmp_path / "t"), compact_every=2)
    found = []
    for number, batch in enumerate([[record(1, 1, "a"), record(2, 3, "a")], [record(3, 2, "b")], [record(4, 1, "c")]]):
        for _ in range(2):
            table.process(spark.createDataFrame(batch, LANDED), number)
        versions = table.table().orderBy("version_no").select("version_no", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "name")
        found.append([tuple(r) for r in versions.collect()])
    assert found == [
        [(1, 1, None, "a")],
        [(1, 1, 2, "a"), (2, 2, 3, "b"), (3, 3, None, "a")],
        [(1, 1, 2, "c"), (2, 2, 3, "b"), (3, 3, None, "a")],
    ]


def test_batches_in_any_order_equal_one_job(spark, tmp_path):
    root = data_dir("odd")
    landed = spark.read.parquet(f"{root}/user_msgs.parquet")
    table = UserHistoryTable(spark, str(tmp_path / "t"), compact_every=2)
    part = F.pmod(F.xxhash64("src_offset"), F.lit(3))
    want = rows(users.user_history(spark, root))
    for number in range(3):
        table.process(landed.where(part == number), number)
    assert rows(table.table()) == want
    table.process(landed.where(part == 2), 2)
    table.process(landed.where(part == 0), 3)
    assert rows(table.table()) == want


def test_a_repeated_batch_may_fold_the_user_table_again(spark, tmp_path):
    landed = spark.read.parquet(f"{data_dir('sf0.001')}/user_msgs.parquet")
    sync = UserTableSync(spark, str(tmp_path / "t"), compact_every=1)
    for _ in range(2):
        sync.process(landed, 0)
    assert rows(sync.table()) == rows(users.user_table_sync(spark, data_dir("sf0.001")))
