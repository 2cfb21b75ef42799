"""Exact similarity join of documents on word n-grams, by vertical partitioning.

All n-grams have one global order, the rarest first. It is cut into fragments,
one for each power of two of the number of sets that hold an n-gram. A pair's
overlap is counted in each fragment by itself, and the counts are added up.

Which pairs are counted follows from exact bounds, so no link is lost:

* Equal sets are joined by their digest and go on as one.
* A set that links to another shares nearly all its n-grams. One sixth of all
  n-grams shows for most sets that they do not; only the rest are looked at whole.
* Linked sets share one of their rarest n-grams. Of the sets that share such an
  n-gram, each is first paired with the plainest one. Where that leaves several
  groups, the other pairs follow, except those whose sizes, or the parities of
  their shares in 512 parts of all n-grams, show that they differ too much.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.near_duplicates import shingle_sets
from tributary.session import checkpoint_root, ship_package
from tributary.sources.tables import table_path

#: n-grams whose hash is below this are a sixth of all: enough to tell most sets apart at the least cost.
SIXTH = np.uint64((1 << 64) // 6)
PARITY_PARTS = 512
#: Keys of this many sets, at 16 bytes each, are small enough to go to all tasks.
BROADCAST_KEYS = 2_000_000


def forget_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    It does so when the objects behind them are collected as garbage, which a
    program with enough memory may never do by itself.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def summarise(documents: DataFrame, words: int) -> DataFrame:
    """Id, set size, set digest and a sixth of the n-grams of each document."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sixths = [], [], []
            for grams in shingle_sets(batch.column("text"), words):
                sizes.append(len(grams))
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()))
                sixths.append(grams[: np.searchsorted(grams, SIXTH)].view(np.int64))
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "sixth": pa.array(sixths, pa.list_(pa.int64())),
                }
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(sums, f"id {kind}, n long, digest binary, sixth array<long>")


def whole_sets(documents: DataFrame, words: int) -> DataFrame:
    """Digest, all n-grams and parities of each document's set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams in shingle_sets(batch.column("text"), words):
                odd = np.bincount((grams % np.uint64(PARITY_PARTS)).astype(np.int64), minlength=PARITY_PARTS) & 1
                yield pa.record_batch(
                    {
                        "digest": pa.array([xxhash.xxh3_128_digest(grams.tobytes())], pa.binary()),
                        "grams": pa.array([grams.view(np.int64)], pa.list_(pa.int64())),
                        "parities": pa.array([np.packbits(odd.astype(bool)).view(np.int64)], pa.list_(pa.int64())),
                    }
                )

    return documents.select("text").mapInArrow(sets, "digest binary, grams array<long>, parities array<long>")


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parities leave room for a link: each unequal parity is a difference."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    unequal = sum(
        (F.bit_count(F.col(f"{a}.parities")[i].bitwiseXOR(F.col(f"{b}.parities")[i])) for i in range(PARITY_PARTS // 64)),
        F.lit(0),
    )
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * unequal <= (100 - percent) * (n + m))


def possible_sets(summed: DataFrame, percent: int) -> DataFrame:
    """The distinct sets that share enough of their sixth of n-grams with others to link to any.

    Copies of a set are told by ``mark``, so an n-gram counts as shared only if different sets hold it.
    """
    # A smaller set links only to its equals.
    able = summed.where((F.col("n") * (100 - percent) >= percent) & F.col("id").isNotNull())
    rows = able.select("row", "mark", F.explode("sixth").alias("gram"))
    repeated = rows.groupBy("gram").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low <> high")
    shared = rows.select("row", "gram").join(repeated.select("gram"), "gram").groupBy("row").agg(F.count("*").alias("shared"))
    missing = F.floor(F.col("n") * (100 - percent) / 100)
    return (
        able.select("row", "digest", "id", "n", F.size("sixth").alias("size"))
        .join(shared, "row", "left")
        .where(F.coalesce("shared", F.lit(0)) >= F.col("size") - missing)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.first("n").alias("n"))
        .withColumn("key", F.monotonically_increasing_id())
    )


def linked(pairs: DataFrame, pieces: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b and other columns) whose overlaps in all fragments add up to a link."""

    def side(name: str) -> DataFrame:
        return pieces.select(F.col("key").alias(name), "fragment", F.col("grams").alias(f"in_{name}"), F.col("n").alias(f"n_{name}"))

    overlaps = (
        pairs.join(side("a"), "a")
        .join(side("b"), ["b", "fragment"])
        .groupBy(*pairs.columns, "n_a", "n_b")
        .agg(F.sum(F.size(F.array_intersect("in_a", "in_b"))).alias("common"))
    )
    common = F.col("common")
    return overlaps.where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select(*pairs.columns)


def similar_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90
) -> DataFrame:
    """Groups of documents connected by links: at least ``percent`` per cent of two sets' n-grams in common.

    Returns id_col, n_shingles (the set's size) and component_id (the smallest
    id of the group). A text with fewer than ``words`` words is one n-gram.
    Null texts and texts without words link to nothing and are alone. Rows
    without an id have no component and link nothing. Rows that share an id
    are compared as separate documents.
    """
    spark = documents.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    summed = (
        summarise(texts, words)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("mark", F.xxhash64("digest"))
        .checkpoint()
    )
    possible = possible_sets(summed, percent).checkpoint()

    forget_shuffles(spark)
    wanted = possible.select(F.col("first").alias("id")).distinct()
    if possible.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    chosen = (
        whole_sets(texts.join(wanted, "id", "left_semi"), words)
        .join(possible, "digest")
        .groupBy("key")
        .agg(*(F.first(c).alias(c) for c in ("n", "grams", "parities")))
        .checkpoint()
    )

    forget_shuffles(spark)
    rows = chosen.select("key", F.explode("grams").alias("gram"))
    holders = rows.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = rows.join(holders, "gram").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("holders", "gram"))).alias("shared"))
    ordered = (
        chosen.select("key", "n", "parities")
        .join(shared, "key")
        .select(
            "key",
            "n",
            "parities",
            F.floor(F.col("n") * (100 - percent) / 100).cast("int").alias("missing"),
            (F.col("n") - F.size("shared")).cast("int").alias("unshared"),
            F.transform("shared", lambda x: x["gram"]).alias("grams"),
            F.transform("shared", lambda x: F.floor(F.log2(x["holders"])).cast("byte")).alias("fragments"),
        )
        .where("unshared <= missing")
        .checkpoint()
    )
    forget_shuffles(spark)
    fragment = F.col("fragment")
    pieces = ordered.select("*", F.explode(F.array_distinct("fragments")).alias("fragment")).select(
        "key",
        "n",
        "fragment",
        F.slice("grams", F.array_position("fragments", fragment).cast("int"), F.size(F.filter("fragments", lambda f: f == fragment))).alias("grams"),
    )
    rarest = ordered.select("key", "unshared", F.explode(F.slice("grams", 1, F.col("missing") + 1 - F.col("unshared"))).alias("gram"))
    hubs = (
        rarest.groupBy("gram")
        .agg(F.min(F.struct("unshared", "key"))["key"].alias("hub"), F.count("*").alias("size"))
        .where("size > 1")
    )
    members = rarest.join(hubs, "gram").select("gram", "key", "hub").checkpoint()
    pairs = (
        members.where("key <> hub")
        .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b"))
        .distinct()
        .checkpoint()
    )
    groups = connected_components(linked(pairs, pieces, percent)).checkpoint()
    others = remaining_pairs(members, ordered.select("key", "n", "parities"), groups, percent).join(pairs, ["a", "b"], "left_anti")
    more = linked(others, pieces, percent).select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    merged = connected_components(more).select(F.col("node").alias("part"), F.col("component").alias("whole"))

    group_of = groups.join(merged, groups["component"] == merged["part"], "left").select(
        F.col("node").alias("key"), F.coalesce("whole", "component").alias("component")
    )
    # A group of one set may join another only in the second round.
    alone = merged.join(groups, merged["part"] == groups["node"], "left_anti").select(
        F.col("part").alias("key"), F.col("whole").alias("component")
    )
    named = group_of.union(alone).join(possible.select("key", "digest", "first"), "key")
    least = named.groupBy("component").agg(F.min("first").alias("group_first"))
    of_digest = named.join(least, "component").select("digest", "group_first")
    classes = summed.where("n > 0 AND id IS NOT NULL")
    firsts = classes.groupBy("digest").agg(F.min("id").alias("first")).join(of_digest, "digest", "left")
    component = firsts.select("digest", F.coalesce("group_first", "first").alias("component_id"))
    return summed.join(component, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def remaining_pairs(members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a rare n-gram and may link: a, b and their groups.

    Only sets outside the largest group of an n-gram look for partners, among
    those of a similar size.
    """
    width = math.log(100 / percent) + 0.001
    grouped = members.join(groups, members["key"] == groups["node"], "left").select(
        "gram", "key", F.coalesce("component", "key").alias("group")
    )
    mixed = (
        grouped.groupBy("gram", "group")
        .count()
        .groupBy("gram")
        .agg(F.max(F.struct("count", "group"))["group"].alias("largest"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select("gram", "largest")
    )
    rows = (
        grouped.join(mixed, "gram").join(sets, "key").withColumn("size_class", F.floor(F.log("n") / width)).checkpoint()
    )
    near = F.explode(F.array(*(F.col("size_class") + i for i in (-1, 0, 1))))
    x, y = rows.where("group <> largest").withColumn("size_class", near).alias("x"), rows.alias("y")
    meet = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.size_class") == F.col("y.size_class"))
    apart = F.col("x.group") != F.col("y.group")
    found = F.array_sort(F.array(F.struct("x.key", "x.group"), F.struct("y.key", "y.group")))
    return (
        x.join(y, meet & apart & may_link("x", "y", percent))
        .select(found.alias("f"))
        .select(
            F.col("f")[0]["key"].alias("a"), F.col("f")[1]["key"].alias("b"),
            F.col("f")[0]["group"].alias("group_a"), F.col("f")[1]["group"].alias("group_b"),
        )
        .distinct()
    )


def document_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that have nine tenths of their word triples in common."""
    return similar_groups(spark.read.parquet(table_path(sf_dir, "documents")))
