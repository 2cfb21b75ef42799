"""Writing rows one at a time through a caller's writer.

The writer has ``open(partition_id, epoch_id) -> bool``, ``process(row)`` and
``close(error)``, the interface of Structured Streaming's ``foreach`` sink, so
one class serves batch frames (``write_rows``) and streams
(``stream.writeStream.foreach(writer)``).  A connection is opened once per task
and closed at its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_rows(df: DataFrame, writer) -> None:
    def run(rows):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        if not writer.open(ctx.partitionId() if ctx else 0, 0):
            return
        error = None
        try:
            for row in rows:
                writer.process(row)
        except Exception as e:
            error = e
            raise
        finally:
            writer.close(error)

    df.foreachPartition(run)
