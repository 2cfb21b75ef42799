"""Counts kept by a stream equal those of one batch. All payloads are made up for the test."""

import json

from tests.conftest import ts
from tributary.plans import sessions
from tributary.streaming.cells import CellTable

RECORDS = "src_partition int, src_offset bigint, broker_ts timestamp, value string"


def event(number, second, user="u", kind="t"):
    """An event ``second`` seconds after 06:00."""
    dt = f"2026-03-02 06:00:{second}"
    return (0, number, ts("2026-03-02 06:00:00.000"), json.dumps({"dt": dt, "type": kind, "area": "a", "username": user}))


def spans(table):
    rows = sessions.sessions(table.cells()).orderBy("username", "session_no").collect()
    return [(r.username, r.end_ms - r.start_ms, r.events, r.types) for r in rows]


def test_late_event_joins_two_sessions(spark, tmp_path):
    """A pause of exactly five minutes stays inside a session, one that is a second longer does not."""
    table = CellTable(spark, str(tmp_path), sessions.session_cells, sessions.SESSION_CELL, sessions.SESSION_TOTALS, fold_every=2)
    first = spark.createDataFrame([event(1, 0), event(2, 300), event(3, 601), event(4, 5, "U"), event(5, 9, None)], RECORDS)
    late = spark.createDataFrame([event(6, 400, kind="T")], RECORDS)
    table.process(first, 0)
    assert spans(table) == [("U", 0, 1, 1), ("u", 300_000, 2, 1), ("u", 0, 1, 1)]
    for _ in range(2):  # A repeated batch changes nothing.
        table.process(late, 1)
        assert spans(table) == [("U", 0, 1, 1), ("u", 601_000, 4, 2)]
