"""Near-duplicate documents by one-permutation MinHash.

Every text is a set of word shingles. One hash per shingle fills all bins of
its signature; an empty bin borrows from another that a fixed random order of
its own picks (optimal densification). Documents that agree in a band of bins
are candidates: each is compared with the first document of its bucket, so a
bucket of n documents makes n - 1 pairs, and links connect documents to groups.
Where a bucket still holds several groups, its other pairs follow, except those
whose set sizes or sketches show that they are too different. All comparisons
are on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.text_bytes import mix, slices, text_buffer, word_hashes
from tributary.session import checkpoint_root, ship_package
from tributary.sources.tables import table_path

#: Bands and bins per band: a pair with a similarity of 0.8 meets in a band with a probability of 0.9999.
BANDS = 32
ROWS = 6
#: The least hash of each bin; the bins split the range of hashes evenly.
BIN_STARTS = np.array([(i << 64) // (BANDS * ROWS) for i in range(BANDS * ROWS)], np.uint64)
#: Bits of a sketch that say whether an odd number of shingles falls on them; one bit of each bin follows.
PARITY_BITS = 512
#: Sets of this size fill nearly all bins, so that the share of equal bins estimates their similarity.
FULL_BINS = 1000


@lru_cache(maxsize=1)
def _orders() -> np.ndarray:
    """For each bin, the order in which it looks for another to borrow from."""
    rng = np.random.default_rng(5)
    return np.array([rng.permutation(BANDS * ROWS) for _ in range(BANDS * ROWS)])


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data, offsets = text_buffer(texts)
    for first, last in slices(len(offsets) - 1, offsets):
        # A space after each text keeps its last word apart from the next text's first.
        at = offsets[first : last + 1] - offsets[first]
        spaced = np.insert(data[offsets[first] : offsets[last]], at[1:], 0x20)
        hashes, places = word_hashes(spaced)
        bounds = np.searchsorted(places, at + np.arange(len(at)))
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            own, size = hashes[low:high], min(words, high - low)
            if not size:
                yield np.zeros(0, np.uint64)
                continue
            joined = np.zeros(len(own) - size + 1, np.uint64)
            for k in range(size):
                joined = joined * np.uint64(0x9E3779B97F4A7C15) + own[k : k + len(joined)]
            yield np.unique(mix(joined))


def bin_values(shingles: np.ndarray) -> np.ndarray:
    """The signature of a non-empty set: one of its hashes per bin."""
    at = np.searchsorted(shingles, BIN_STARTS)
    ends = np.append(at[1:], len(shingles))
    filled = at < ends
    signature = shingles[np.minimum(at, len(shingles) - 1)]
    if not filled.all():
        have = np.flatnonzero(filled)
        empty = np.flatnonzero(~filled)
        signature[empty] = signature[have[np.argmin(_orders()[np.ix_(empty, have)], axis=1)]]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band of a signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.astype(np.int64)


def sketch(shingles: np.ndarray, signature: np.ndarray) -> np.ndarray:
    """The parity bits of a set and the lowest bit of each bin, packed into 64-bit numbers."""
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(np.concatenate([odd, (signature & np.uint64(1)).astype(np.int64)]).astype(bool)).view(np.int64)


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and sketches of the rows ``a`` and ``b`` leave a similarity of ``percent`` possible.

    Sets differ in at least as many shingles as their parity bits do, so these
    never rule out a similar pair. The bits of the bins do so for one pair in a
    million, and only count for large sets, whose parity bits say little.
    """

    def differing(first: int, last: int) -> Column:
        words = (F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(first, last))
        return sum(words, F.lit(0))

    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    bins, share = BANDS * ROWS, (1 - percent / 100) / 2
    most = math.ceil(bins * share + 5 * math.sqrt(bins * share * (1 - share)))
    parity = PARITY_BITS // 64
    return (
        (100 * F.least(n, m) >= percent * F.greatest(n, m))
        & ((100 + percent) * differing(0, parity) <= (100 - percent) * (n + m))
        & ((F.least(n, m) < FULL_BINS) | (differing(parity, parity + bins // 64) <= most))
    )


def set_similarity(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and of the union of two sorted sets."""
    both = np.concatenate([a, b])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common, len(a) + len(b) - common


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """Id, set size, set digest, band keys and sketch of each document; ``documents`` has id and text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signature = bin_values(shingles) if len(shingles) else None
                bands.append(None if signature is None else band_keys(signature))
                sketches.append(None if signature is None else sketch(shingles, signature))
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                }
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(sign, f"id {kind}, n long, digest binary, bands array<long>, sketch array<long>")


def remaining_pairs(members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a bucket and may be similar: id, the smaller id as hub, and both groups.

    ``members`` has the ids and bands of buckets, ``sets`` the n and sketch of
    each id, and ``groups`` the component of each node that has links. In a
    bucket, only documents outside its largest group look for partners, and
    only among sets of a similar size.
    """
    width = math.log(100 / percent) + 0.001
    placed = members.join(groups, members["id"] == groups["node"], "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")
    )
    mixed = (
        placed.groupBy("band", "component")
        .count()
        .groupBy("band")
        .agg(F.max(F.struct("count", "component"))["component"].alias("largest"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select("band", "largest")
    )
    rows = (
        placed.join(mixed, "band")
        .join(sets.select("id", "n", "sketch"), "id")
        .withColumn("size_class", F.floor(F.log("n") / width))
        .checkpoint()
    )
    near_classes = F.explode(F.array(*(F.col("size_class") + i for i in (-1, 0, 1))))
    seeking = rows.where("component <> largest").withColumn("size_class", near_classes)
    a, b = seeking.alias("a"), rows.alias("b")
    same_bucket = (F.col("a.band") == F.col("b.band")) & (F.col("a.size_class") == F.col("b.size_class"))
    apart = F.col("a.component") != F.col("b.component")
    first = F.col("a.id") < F.col("b.id")
    return (
        a.join(b, same_bucket & apart & may_be_similar("a", "b", percent))
        .select(
            F.greatest("a.id", "b.id").alias("id"),
            F.least("a.id", "b.id").alias("hub"),
            F.when(first, F.col("b.component")).otherwise(F.col("a.component")).alias("id_group"),
            F.when(first, F.col("a.component")).otherwise(F.col("b.component")).alias("hub_group"),
        )
        .distinct()
    )


def near_duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` per cent in common.

    Returns id_col, n_shingles, component_id (the smallest id of the group) and
    kept (whether it is this one). Documents with equal sets are linked without
    a comparison. Those without any word are alone, and so are rows without an
    id, which have no component.
    """
    spark = documents.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = signatures(texts, words).checkpoint()

    sets = signed.where("n > 0 AND id IS NOT NULL")
    firsts = sets.groupBy("digest").agg(F.min("id").alias("first"))
    distinct_sets = sets.join(firsts, (sets["digest"] == firsts["digest"]) & (sets["id"] == firsts["first"])).select(
        "id", "n", "bands", "sketch"
    )
    members = distinct_sets.select("id", F.explode("bands").alias("band"))
    hubs = (
        members.groupBy("band")
        .agg(F.min("id").alias("hub"), F.count("*").alias("size"))
        .where("size > 1")
        .checkpoint()
    )
    pairs = (
        members.join(hubs.select("band", "hub"), "band")
        .where("id <> hub")
        .select("id", "hub")
        .distinct()
        .checkpoint()
    )

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        found, last, other = [], None, None
        for mine, text in zip(shingle_sets(a, words), b, strict=True):
            text = text.as_py()
            if text != last or other is None:
                last, other = text, next(shingle_sets(pa.array([text]), words))
            common, union = set_similarity(mine, other)
            found.append(100 * common >= percent * union)
        return pa.array(found, pa.bool_())

    def compared(candidates: DataFrame) -> DataFrame:
        return (
            candidates.join(texts, "id")
            .withColumnsRenamed({"text": "mine", "id": "a", "hub": "id"})
            .join(texts, "id")
            .where(similar("mine", "text"))
            .drop("mine", "text")
            .withColumnRenamed("id", "b")
            .checkpoint()
        )

    groups = connected_components(compared(pairs)).checkpoint()
    crowded = members.join(hubs.where("size > 2"), "band").select("band", "id")
    others = remaining_pairs(crowded, distinct_sets, groups, percent).join(pairs, ["id", "hub"], "left_anti")
    joined = connected_components(compared(others).select(F.col("id_group").alias("a"), F.col("hub_group").alias("b")))
    merged = joined.withColumnsRenamed({"node": "part", "component": "whole"})
    names = firsts.join(groups, firsts["first"] == groups["node"], "left").select(
        "digest", F.coalesce("component", "first").alias("part")
    )
    first_of = names.join(merged, "part", "left").select("digest", F.coalesce("whole", "part").alias("component_id"))
    has_words = F.col("n") > 0
    return (
        signed.join(first_of, "digest", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.when(has_words & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of two words."""
    return near_duplicate_groups(spark.read.parquet(table_path(sf_dir, "documents")), words=2)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, with its columns unchanged.

    Uses shingles of five words. Rows that share an id stay or go together.
    """
    gone = near_duplicate_groups(docs).where("NOT kept").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
