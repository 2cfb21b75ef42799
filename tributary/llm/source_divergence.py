"""How far the word use of each source departs from the other sources of its language.

Words are counted per language and source in one pass over the texts. Each
group's counts then lie in sorted arrays of term ids, cut into slices of the
vocabulary, so that no row holds a whole vocabulary. One task row per unordered
pair of sources and slice merges two arrays: it looks the shorter one up in the
longer one and prices the common terms, those of one side only, and those that
neither has, in both directions. All values are whole numbers.

A null text, language or source counts as an empty one. A source without any
kept term still has its pairs. Repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.session import checkpoint_root, ship_package
from tributary.sources.tables import table_path

#: Shares of a term are counted in parts of this many.
PARTS = 1_000_000_000
#: Terms of a language that one slice holds on average.
SLICE_TERMS = 8192
#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 400_000

#: Maps A-Z to a-z, keeps a-z and all bytes of other scripts, and turns the rest into spaces.
TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def count_terms(documents: DataFrame) -> DataFrame:
    """Partial counts: lang, source, term, count (occurrences) and docs (texts that hold it).

    Every group also has rows with a null term and a count of 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, held = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (lang, source) not in groups:
                    groups[lang, source] = Counter(), Counter()
                uses, texts = groups[lang, source]
                terms = text.encode().translate(TERM_BYTES).split()
                before = len(texts)
                uses.update(terms)
                texts.update(set(terms))
                held += len(texts) - before
                if held > HELD_TERMS:
                    yield from rows(groups)
                    groups, held = {}, 0
        yield from rows(groups)

    def rows(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, texts) in groups.items():
            size = len(uses) + 1
            yield pa.record_batch(
                {
                    "lang": pa.repeat(pa.scalar(lang, pa.string()), size),
                    "source": pa.repeat(pa.scalar(source, pa.string()), size),
                    "term": pa.array([None, *uses], pa.binary()).cast(pa.string()),
                    "count": pa.array([0, *uses.values()], pa.int64()),
                    "docs": pa.array([0, *(texts[term] for term in uses)], pa.int64()),
                }
            )

    columns = (F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text"))
    return documents.select(*columns).mapInArrow(count, "lang string, source string, term string, count long, docs long")


def share(count: Column, total: Column) -> Column:
    """1 and the floor of PARTS * (count + 1) / total, without overflow."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(PARTS), total) + 1


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """The same as ``share`` for an array of counts; large totals are divided in three steps."""
    if total < (1 << 63) // PARTS:
        return (counts + 1) * PARTS // total + 1
    result, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        result = result * 1000 + digits
    return result + 1


def squared_gap(p, q):
    """The two-way price of shares p and q: (p - q)^2 over q, and over p."""
    square = (p - q) * (p - q)
    return square // q, square // p


def merge_pair(a: tuple, b: tuple, total_a: int, total_b: int, terms: int) -> tuple[int, int]:
    """Both prices of a pair over a slice of ``terms`` terms; a and b are sorted ids and their counts."""
    (ids_a, counts_a), (ids_b, counts_b) = a, b
    if len(ids_a) > len(ids_b):
        there, back = merge_pair(b, a, total_b, total_a, terms)
        return back, there
    at = np.searchsorted(ids_b, ids_a)
    common = at < len(ids_b)
    common[common] = ids_b[at[common]] == ids_a[common]
    only_b = np.ones(len(ids_b), bool)
    only_b[at[common]] = False
    none_a, none_b = (shares(np.zeros(1, np.int64), total) for total in (total_a, total_b))
    p_a, p_b = shares(counts_a, total_a), shares(counts_b, total_b)
    neither = terms - len(ids_a) - int(only_b.sum())
    there = back = 0
    for times, (over_b, over_a) in (
        (1, squared_gap(p_a[common], p_b[at[common]])),
        (1, squared_gap(p_a[~common], none_b)),
        (1, squared_gap(none_a, p_b[only_b])),
        (neither, squared_gap(none_a, none_b)),
    ):
        there += times * int(over_b.sum())
        back += times * int(over_a.sum())
    return there, back


def price_pairs(tasks: DataFrame) -> DataFrame:
    """``there`` and ``back`` for every row of ``tasks``: a pair of sources and a slice."""

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def side(batch: pa.RecordBatch, name: str, row: int) -> tuple[np.ndarray, np.ndarray]:
            found = batch.column(name)[row]
            if not found.is_valid:
                return np.zeros(0, np.int64), np.zeros(0, np.int64)
            return tuple(found.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))

        for batch in batches:
            totals = [batch.column(c).to_pylist() for c in ("total_a", "total_b", "terms")]
            found = [
                merge_pair(side(batch, "terms_a", row), side(batch, "terms_b", row), *numbers)
                for row, numbers in enumerate(zip(*totals, strict=True))
            ]
            there, back = zip(*found, strict=True) if found else ((), ())
            columns = [batch.column(c) for c in ("lang", "a", "b")]
            columns += [pa.array(there, pa.int64()), pa.array(back, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "a", "b", "there", "back"])

    return tasks.mapInArrow(price, "lang string, a string, b string, there long, back long")


def source_divergence(documents: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare each source with the others of its language, and find its typical terms.

    ``documents`` has lang, source and text. A language keeps the terms that at
    least ``min_docs`` of its texts hold. Returns lang, source, part, item,
    value and rank: part ``pair`` lists every other source, part ``term`` the
    ``top_terms`` terms that the source uses most above the language's average.
    """
    ship_package(documents.sparkSession)
    checkpoint_root(documents.sparkSession)
    of_term = Window.partitionBy("lang", "term")
    counted = (
        # One shuffle serves the sums and the windows over a term's sources.
        count_terms(documents)
        .repartition("lang", "term")
        .groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .withColumn("lang_docs", F.sum("docs").over(of_term))
        .withColumn("lang_count", F.sum("count").over(of_term))
        .withColumn("first", F.row_number().over(of_term.orderBy("source")) == 1)
        .where(F.col("term").isNull() | (F.col("lang_docs") >= min_docs))
        .checkpoint()
    )
    kept = counted.where("term IS NOT NULL")
    of_group = counted.groupBy("lang", "source").agg(F.sum("count").alias("uses"))
    of_lang = counted.groupBy("lang").agg(
        F.sum("count").alias("lang_uses"), F.count_if(F.col("first") & F.col("term").isNotNull()).alias("lang_terms")
    )
    groups = (
        of_group.join(of_lang, "lang")
        .select("lang", "source", (F.col("uses") + F.col("lang_terms")).alias("total"), (F.col("lang_uses") + F.col("lang_terms")).alias("lang_total"))
        .checkpoint()
    )

    p, q = F.col("p"), F.col("q")
    typical = (
        kept.join(groups, ["lang", "source"])
        .where("count > 0")
        .select("lang", "source", F.col("term").alias("item"), share(F.col("count"), F.col("total")).alias("p"), share(F.col("lang_count"), F.col("lang_total")).alias("q"))
        .where(p > q)
        .select("lang", "source", F.lit("term").alias("part"), "item", F.call_function("div", (p - q) * (p - q), q).alias("value"))
    )

    slices = kept.where("first").count() // SLICE_TERMS + 1
    in_slice = Window.partitionBy("lang", "slice")
    numbered = kept.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices))).withColumn(
        "id", F.dense_rank().over(in_slice.orderBy("term")).cast("long")
    )
    arrays = numbered.groupBy("lang", "slice", "source").agg(
        F.array_sort(F.collect_list(F.struct("id", "count"))).alias("terms")
    ).checkpoint()
    sizes = numbered.groupBy("lang", "slice").agg(F.max("id").alias("terms"))

    def side(name: str) -> DataFrame:
        return groups.select("lang", F.col("source").alias(name), F.col("total").alias(f"total_{name}"))

    def terms(name: str) -> DataFrame:
        return arrays.select("lang", "slice", F.col("source").alias(name), F.col("terms").alias(f"terms_{name}"))

    pairs = side("a").join(side("b"), "lang").where("a < b")
    tasks = pairs.join(sizes, "lang").join(terms("a"), ["lang", "slice", "a"], "left").join(terms("b"), ["lang", "slice", "b"], "left")
    priced = price_pairs(tasks).groupBy("lang", "a", "b").agg(F.sum("there").alias("there"), F.sum("back").alias("back"))
    both_ways = F.inline(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item"), F.col("there").alias("value")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item"), F.col("back").alias("value")),
    ))
    compared = (
        pairs.join(priced, ["lang", "a", "b"], "left")
        .select("lang", both_ways)
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    )

    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return (
        typical.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top_terms)
        .unionByName(compared.withColumn("rank", F.row_number().over(best)))
    )


def document_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The divergence of all sources of the documents."""
    return source_divergence(spark.read.parquet(table_path(sf_dir, "documents")))
