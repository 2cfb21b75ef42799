"""Parallel counting sources as a partitioned streaming source.

Each source counts 1, 2, 3, ... on its own.  The reader keeps one offset per
source (the last ``n`` delivered) and plans one input partition per source,
so sources are read in parallel and a restarted query resumes every source
after its own last delivered tick.  Ticks are read from the landed Parquet
ticks with Arrow inside the task that owns the source; identical landed
copies are delivered once.

Register with ``spark.dataSource.register(CounterTicksSource)`` and read with
``spark.readStream.format("counter_ticks").option("path", ...)
.option("sources", "0,1,2").load()``.
"""

from __future__ import annotations

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "source_id int, n bigint, emitted_at timestamp"


class SourceRange(InputPartition):
    def __init__(self, source_id: int, start: int, end: int):
        self.source_id = source_id
        self.start = start
        self.end = end


class CounterTicksReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.sources = [int(s) for s in options["sources"].split(",")]

    def initialOffset(self) -> dict:
        return {str(s): 0 for s in self.sources}

    def _landed_max(self) -> dict:
        """Greatest landed ``n`` per source, from the two integer columns only."""
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        table = ds.dataset(self.path, format="parquet").to_table(
            columns=["source_id", "n"], filter=pc.field("source_id").isin(self.sources)
        )
        grouped = table.group_by("source_id").aggregate([("n", "max")])
        return {str(s): int(m) for s, m in zip(grouped["source_id"].to_pylist(), grouped["n_max"].to_pylist())}

    def latestOffset(self) -> dict:
        """Every source's last landed tick; the next batch reads up to it."""
        landed = self._landed_max()
        return {s: landed.get(s, 0) for s in map(str, self.sources)}

    def partitions(self, start: dict, end: dict) -> list[SourceRange]:
        return [SourceRange(int(s), start.get(s, 0), end[s]) for s in end if end[s] > start.get(s, 0)]

    def read(self, partition: SourceRange):
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        f = (
            (pc.field("source_id") == partition.source_id)
            & (pc.field("n") > partition.start)
            & (pc.field("n") <= partition.end)
        )
        table = ds.dataset(self.path, format="parquet").to_table(columns=["source_id", "n", "emitted_at"], filter=f)
        emitted = table["emitted_at"]
        if emitted.type.tz is None:
            # Spark's default INT96 timestamps read back without a zone; they hold UTC.
            table = table.set_column(2, "emitted_at", pc.assume_timezone(emitted, "UTC"))
        seen = set()
        for row in zip(*(table[c].to_pylist() for c in ("source_id", "n", "emitted_at"))):
            if row[1] not in seen:
                seen.add(row[1])
                yield row

    def commit(self, end: dict) -> None:
        pass


class CounterTicksSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "counter_ticks"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return CounterTicksReader(self.options)


def counter_stream(spark, path: str, sources: list[int]):
    from tributary.session import ship_package

    ship_package(spark)
    spark.dataSource.register(CounterTicksSource)
    return (
        spark.readStream.format("counter_ticks")
        .option("path", path)
        .option("sources", ",".join(map(str, sources)))
        .load()
    )
