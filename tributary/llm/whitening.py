"""Whitened leading components of embedding vectors.

Entries become whole numbers, so that sums over all vectors are exact. One pass
adds up the vectors, a second the products of their deviations from the mean.
Only these sums, whose size depends on the vectors' length and not on their
number, reach the program that starts the jobs. There the leading eigenpairs of
the covariance come from spectrum slicing. A third pass measures how far the
whitened values are from being uncorrelated with variance 1.

Vectors that are null or hold a null, an infinite entry, NaN or an entry beyond
2**52 are left out, and so are those whose length is not the most frequent one.
Components without any variance are left out too: if all vectors are equal, or
there is none, the result is empty. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.spectrum import leading_eigenpairs
from tributary.session import ship_package
from tributary.sources.tables import table_path

#: An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Sums are kept in two halves, of the numbers above and below this many bits.
LOW_BITS = 24
#: Entries beyond this size are left out like infinite ones.
GREATEST = 2.0**52


def whole_vectors(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The usable vectors by length: their rows in ``column``, and their entries as whole numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    present = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    column = column.drop_null()
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = pc.fill_null(column.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    found = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        own = entries if len(rows) == len(lengths) else entries[(starts[rows, None] + np.arange(length)).ravel()]
        own = own.reshape(len(rows), length)
        usable = (np.abs(own) <= GREATEST).all(axis=1)
        if not usable.all():
            rows, own = rows[usable], own[usable]
        if len(rows):
            found[length] = present[rows], np.floor(SCALE * own).astype(np.int64) + SHIFT
    return found


def _sums(vectors: DataFrame, partial, kind: str) -> dict[int, np.ndarray]:
    """Add up the arrays that ``partial`` gives for each partition, by key.

    ``partial`` turns the partition's vectors into a dict of arrays. The tasks
    that add them hold one array per key.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from rows(partial(whole_vectors(batch.column(0)) for batch in batches))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for key, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = values.values.to_numpy()
                totals[key] = totals[key] + values if key in totals else values
        yield from rows(totals)

    def rows(totals: dict) -> Iterator[pa.RecordBatch]:
        for key, values in totals.items():
            yield pa.record_batch({"key": pa.array([key], pa.int64()), "values": pa.array([values])})

    schema = f"key long, values array<{kind}>"
    partials = vectors.mapInArrow(first, schema)
    return {r.key: np.array(r["values"]) for r in partials.repartition("key").mapInArrow(add, schema).toLocalIterator()}


def _add_products(totals: dict, deviations: np.ndarray) -> None:
    for key, values in enumerate(deviations.T @ deviations):
        totals[key] = totals[key] + values if key in totals else values


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """Project each vector on the leading components of all, scaled to variance 1.

    Returns id_col and, for each component from 1 on: component, n (vectors
    used), deviation (n * n times the squared distance from the mean, exact;
    null where it does not fit a long), whitened, explained (the component's
    share of the variance) and identity_error (the greatest difference between
    the covariance of the whitened values and the identity).
    """
    ship_package(vectors.sparkSession)
    kind = vectors.schema[id_col].dataType.simpleString()
    result = (
        f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    only_vectors = vectors.select(F.col(vector_col))

    def plain_sums(batches) -> dict:
        totals = {}
        for found in batches:
            for length, (_, x) in found.items():
                halves = [[len(x)], (x >> LOW_BITS).sum(axis=0), (x & ((1 << LOW_BITS) - 1)).sum(axis=0)]
                values = np.concatenate(halves)
                totals[length] = totals[length] + values if length in totals else values
        return totals

    by_length = _sums(only_vectors, plain_sums, "long")
    if not by_length:
        return vectors.sparkSession.createDataFrame([], result)
    length = max(by_length, key=lambda k: (by_length[k][0], k))
    n, *halves = by_length[length].tolist()
    sums = [(high << LOW_BITS) + low for high, low in zip(halves[:length], halves[length:], strict=True)]
    # The mean as a whole number and the rest, so that deviations lose no digits.
    centre = np.array([total // n for total in sums], np.int64)
    rest = np.array([total % n for total in sums], np.int64)

    def deviations(x: np.ndarray) -> np.ndarray:
        return (x - centre).astype(float) - rest / n

    def products(batches) -> dict:
        totals = {}
        for found in batches:
            if length in found:
                _add_products(totals, deviations(found[length][1]))
        return totals

    rows = _sums(only_vectors, products, "double")
    covariance = np.array([rows[i] for i in range(length)]) / n
    values, directions = leading_eigenpairs(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], result)
    weights = (directions / np.sqrt(values)[:, None]).T
    explained = values / np.trace(covariance)

    def whitened_products(batches) -> dict:
        totals = {}
        for found in batches:
            if length in found:
                _add_products(totals, deviations(found[length][1]) @ weights)
        return totals

    rows = _sums(only_vectors, whitened_products, "double")
    after = np.array([rows[i] for i in range(len(values))]) / n
    identity_error = float(np.abs(after - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            found = whole_vectors(batch.column(1))
            if length not in found:
                continue
            own, x = found[length]
            apart = deviations(x)
            # Whole numbers wrap around without harm where the sum itself fits a long.
            exact = ((n * (x - centre) - rest) ** 2).sum(axis=1)
            fits = (float(n) ** 2 * (apart**2).sum(axis=1) < 2.0**63) & (exact >= 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(own, k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(k * len(x), n)),
                    pa.array(np.repeat(exact, k), mask=np.repeat(~fits, k)),
                    pa.array((apart @ weights).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(k * len(x), identity_error)),
                ],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.select(F.col(id_col), F.col(vector_col)).mapInArrow(project, result)


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whiten(spark.read.parquet(table_path(sf_dir, "embeddings")))
