"""Offset ranges and the topic archive: every record once, whatever the batches. The small records are made up."""

import pytest

from tests.conftest import data_dir, ts
from tributary.plans import topics
from tributary.streaming import archive

LANDED = "topic string, src_partition int, src_offset long, broker_ts timestamp, value string"


def rows(*numbers, hour="06", value="v"):
    return [("t", 0, n, ts(f"2026-03-02 {hour}:00:00.000"), value) for n in numbers]


def test_an_hour_archived_again_is_replaced(spark, tmp_path):
    kept = archive.TopicArchive(spark, str(tmp_path))
    kept.archive(spark.createDataFrame(rows(1, 2, 2) + rows(3, hour="07", value=None), LANDED))
    kept.archive(spark.createDataFrame(rows(1, 2, 5, value="é"), LANDED))
    assert sorted((r.src_offset, r.value) for r in kept.records().collect()) == [(1, "é"), (2, "é"), (3, None), (5, "é")]
    assert sorted(tuple(r)[3:] for r in kept.manifest().collect()) == [(1, 1, 0, 3, 3), (3, 0, 6, 1, 5)]


def test_archive_holds_what_landed(spark, tmp_path):
    landed = topics.labelled(spark, data_dir("sf0.001"))
    kept = archive.TopicArchive(spark, str(tmp_path))
    kept.archive(landed)
    assert kept.records().exceptAll(landed.distinct()).isEmpty() and kept.records().count() == landed.distinct().count()
