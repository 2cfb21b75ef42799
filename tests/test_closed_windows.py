"""Windows on a stream against a line-by-line version, for several splits into batches. The lines are made up."""

import random
from datetime import timedelta

import pandas as pd
import pytest

from tests.conftest import ts
from tributary.streaming import reordered_lines
from tributary.streaming.windows import folded

START = 1_772_431_200_000


def made_up_lines():
    rng = random.Random(8)
    lines, at = [], ts("2026-03-02 06:00:00.000")
    for i in range(400):
        at += timedelta(milliseconds=rng.choice([0, 20, 400]))
        behind = rng.choice([0, 0, 100, 2500, 9000, 14000])
        lines.append((i, at, f"{rng.choice('ab')},{int(at.timestamp() * 1000) - behind}"))
    lines += [(1000, at, "a,-5"), (1001, at, "no number"), (1002, at, ""), (1003, at, f"a,{-(2**63)}")]
    return lines


def line_by_line(lines):
    """(key, window) to the kept (ms, line_id) in order, and the late ids with their watermark."""
    greatest, kept, late = 0, {}, {}
    for line_id, _, line in sorted(lines, key=lambda r: (r[1], r[0])):
        key, _, number = line.partition(",")
        if number.lstrip("-").isdigit():
            ms, watermark = int(number), greatest - 10_000
            start = ms // 3000 * 3000
            if watermark >= start + 2999:
                late[line_id] = watermark
            else:
                kept.setdefault((key, start), []).append((ms, line_id))
            greatest = max(greatest, ms)
    return {k: sorted(v) for k, v in kept.items()}, late


@pytest.mark.parametrize("cuts", [[], [150], [3, 90, 91, 300]])
def test_batch_ends_change_nothing(spark, tmp_path, cuts):
    lines = made_up_lines()
    sent = {}
    sum_of_times = folded(lambda a, b: a + b, "ms", "total")

    def total(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        assert rows.ms.is_monotonic_increasing
        return sum_of_times(key, rows.assign(ms=rows.ms - START))[["key", "window_start_ms", "total"]]

    def run():
        return reordered_lines.line_windows(
            spark, str(tmp_path / "out"), window_fn=total, window_schema="key string, window_start_ms long, total long",
            late_writer=lambda rows, batch: sent.update({batch: [r.line_id for r in rows.collect()]}),
        )

    edges = [0, *cuts, len(lines)]
    for number, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        batch = spark.createDataFrame(lines[low:high], reordered_lines.LINES)
        run().process(batch, number)
        if number == 1:
            run().finish()
            run().process(batch, number)
    windows = run()
    windows.finish()
    kept, late = line_by_line(lines)
    got = {r.line_id: (r.position, r.window_rows) for r in windows.rows().collect()}
    assert got == {line_id: (i + 1, len(rows)) for rows in kept.values() for i, (_, line_id) in enumerate(rows)}
    assert {r.line_id: r.watermark_ms for r in windows.late().collect()} == late
    assert sorted(i for ids in sent.values() for i in ids) == sorted(late)
    totals = {(r.key, r.window_start_ms): r.total for r in windows.results().collect() if r.window_start_ms > 0}
    assert totals == {k: sum(ms - START for ms, _ in rows) for k, rows in kept.items() if k[1] > 0}
