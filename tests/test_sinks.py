"""Sinks: search documents, list pushes, JDBC upsert, per-row writer, files."""

import glob
import json
import os

from pyspark.sql import functions as F

from tests.clients import FolderListClient
from tests.conftest import data_dir, ts
from tributary.plans import text, users
from tributary.sinks import jdbc
from tributary.sinks.kv_list import push_lists
from tributary.sinks.row_writer import write_rows
from tributary.streaming.table_sync import UserTableSync

ROOT = "sf0.001"


def test_name_lists_newest_first(spark, tmp_path):
    folder = str(tmp_path / "lists")
    rows = users.user_json_table(spark, data_dir(ROOT)).where(F.col("user_id").isNotNull() & F.col("name").isNotNull())
    push_lists(rows, "user_id", "name", ["broker_ts", "src_partition", "src_offset"], lambda: FolderListClient(folder))
    lists = {}
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path, encoding="utf-8") as f:
            for line in f:
                cmd = json.loads(line)
                lists.setdefault(cmd["key"], []).insert(0, cmd["value"])
    want = {r.user_id: list(r.names) for r in users.user_name_history(spark, data_dir(ROOT)).collect()}
    assert lists == want


CASTS = {"user_id": "VARCHAR(64)", "name": "VARCHAR(256)", "age": "VARCHAR(64)", "sex": "VARCHAR(16)"}


def user_database(spark, tmp_path):
    """An embedded database with an empty user table."""
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    jdbc.create_table(
        spark,
        url,
        "CREATE TABLE users_t (user_id VARCHAR(64) PRIMARY KEY, name VARCHAR(256), age VARCHAR(64), "
        "sex VARCHAR(16), create_time TIMESTAMP, update_time TIMESTAMP)",
        props,
    )
    return url, props


def test_older_batch_keeps_newer_database_row(spark, tmp_path):
    """The records are made up for the test."""
    url, props = user_database(spark, tmp_path)
    sync = UserTableSync(spark, str(tmp_path / "table"), jdbc_target={"url": url, "table": "users_t", "properties": props, "casts": CASTS})
    schema = "src_partition int, src_offset bigint, broker_ts timestamp, value string"
    for number, (hour, name) in enumerate((("08", "new"), ("07", "old"))):
        row = (0, number, ts(f"2026-03-02 {hour}:00:00.000"), json.dumps({"userId": 1, "name": name}))
        sync.process(spark.createDataFrame([row], schema), number)
    stored = spark.read.jdbc(url, "users_t", properties=props)
    assert [r[0] for r in stored.select("NAME").collect()] == ["new"] == [r.name for r in sync.table().collect()]


def test_jdbc_upsert_is_idempotent(spark, tmp_path):
    url, props = user_database(spark, tmp_path)
    table = users.user_table_sync(spark, data_dir(ROOT))
    for _ in range(2):
        jdbc.upsert(
            spark, table, url, "users_t", "user_id", props,
            casts=CASTS,
        )
    got = spark.read.jdbc(url, "users_t", properties=props)
    assert got.count() == table.count()
    assert sorted(tuple(r) for r in got.select("user_id", "name").collect()) == sorted(
        tuple(r) for r in table.select("user_id", "name").collect()
    )


class CountingWriter:
    """A per-row writer that opens one file per task."""

    def __init__(self, folder):
        self.folder = folder

    def open(self, partition_id, epoch_id):
        os.makedirs(self.folder, exist_ok=True)
        self.handle = open(os.path.join(self.folder, f"part-{partition_id}.txt"), "w", encoding="utf-8")
        return True

    def process(self, row):
        self.handle.write(row.user_id + "\n")

    def close(self, error):
        self.handle.close()


def test_row_writer_sees_every_row(spark, tmp_path):
    folder = str(tmp_path / "rows")
    table = users.user_table_sync_strict(spark, data_dir(ROOT))
    write_rows(table, CountingWriter(folder))
    written = []
    for path in glob.glob(os.path.join(folder, "*.txt")):
        with open(path, encoding="utf-8") as f:
            written += f.read().split()
    assert sorted(written) == sorted(r.user_id for r in table.collect())


def test_word_count_csv_and_line_parts(spark, tmp_path):
    root = data_dir(ROOT)
    back = text.word_count_to_csv(spark, root, str(tmp_path / "wc"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in text.word_count(spark, root).collect())
    parts = text.write_line_parts(spark, root, str(tmp_path / "parts"), parts=3)
    assert sorted(r.line for r in parts.collect()) == sorted(r.line for r in text.lines(spark, root).collect())
    assert len(glob.glob(str(tmp_path / "parts" / "part-*"))) == 3
