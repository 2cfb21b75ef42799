"""Pushing values to the head of per-key lists in a key-value store.

Rows are clustered by key and sorted by arrival inside each partition, so each
task pushes its keys' values in order without building any list in memory;
the newest value ends up first.  ``client_factory()`` runs once per task and
returns an object with ``lpush(key, value)``.  Pushes are at least once: a
retried task pushes its values again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def push_lists(
    df: DataFrame, key_col: str, value_col: str, order_cols: list[str], client_factory: Callable[[], object]
) -> None:
    def push(rows):
        client = client_factory()
        for row in rows:
            client.lpush(row[key_col], row[value_col])
        close = getattr(client, "close", None)
        if close:
            close()

    (
        df.select(key_col, value_col, *order_cols)
        .repartition(key_col)
        .sortWithinPartitions(key_col, *order_cols)
        .foreachPartition(push)
    )
