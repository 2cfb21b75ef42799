"""Mixing the sources of a corpus to target weights.

Each source's documents are dealt by a hash of their id into the same number of
blocks, so a block is a fixed fraction of its source at every size. A source is
drawn block by block in a permuted order, over again once it is used up, until
its words reach the target. How many draws of each source go to which output
shard is decided by a tree: every node deals its exact quotas to its two halves
by a multivariate hypergeometric draw, so each shard is a fair sample of the
mix, no draw is lost or given twice, and a task can work out any shard's quotas
from the seed alone. Rerunning a lost task gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.text_bytes import count_words
from tributary.session import checkpoint_root, ship_package
from tributary.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCKS = 4096
SHARDS = 64


def word_count(text: Column) -> Column:
    """The number of words of each text; a null has none."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(count_words(texts), pa.int64())

    return count(text)


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, share: float = 1.0
) -> dict[str | None, float]:
    """How many words the mix should take from each source.

    Sources in code-point order, null last, take the weights in turn. ``share``
    of all words is split by weight; a source gives at most ``most`` times its
    size, and what it cannot give goes to the others by their weights.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_ = {}, share * sum(sizes.values()), list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        if not full:
            targets |= {s: unit * weight[s] for s in open_}
            break
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def draw_blocks(blocks: pd.DataFrame, target: float, seed: int) -> pd.DataFrame:
    """The blocks of one source in the order of their draws: pass, block and draw number.

    Each pass goes through all blocks in an order of its own. In the last pass
    a block that would overshoot the target is left out and later ones may fit.
    """
    blocks = blocks.sort_values("block")
    words, left, drawn = blocks["words"].to_numpy(), target, []
    for turn in range(int(np.ceil(target / max(1, words.sum())))):
        order = np.random.default_rng([seed, turn]).permutation(len(words))
        if words.sum() > left:
            fits = []
            for i in order:
                if words[i] <= left:
                    fits.append(i)
                    left -= words[i]
            order = np.array(fits, np.int64)
        else:
            left -= words.sum()
        drawn.append(pd.DataFrame({"turn": turn, "block": blocks["block"].to_numpy()[order]}))
    out = pd.concat(drawn) if drawn else pd.DataFrame({"turn": [], "block": []})
    return out.assign(draw=np.arange(len(out))).astype({"turn": "int32", "block": "int32", "draw": "int64"})


def shard_quotas(quotas: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """From which to before which draw of each source a shard takes.

    Walks down the splitting tree from the root, which holds all draws, to the
    shard's leaf. Shards get equally many draws, give or take one.
    """
    begin, counts, low, high, total = np.zeros_like(quotas), quotas.copy(), 0, shards, int(quotas.sum())
    while high - low > 1:
        middle = (low + high) // 2
        goes_left = total * middle // shards - total * low // shards
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(counts, goes_left, method="marginals")
        if shard < middle:
            counts, high = left, middle
        else:
            begin, counts, low = begin + left, counts - left, middle
    return begin, begin + counts


def block_of(id_col: Column, blocks: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(blocks)).cast("int")


def plan_mix(sizes: DataFrame, targets: dict[str | None, float], blocks: int, shards: int, seed: int) -> DataFrame:
    """Which blocks the mix takes: source, block and ``takes``, a list of (shard, turn).

    ``sizes`` has a row per document with mix_source, mix_block and mix_size.
    The result has at most ``blocks`` rows per source.
    """
    spark = sizes.sparkSession
    if not targets:
        return spark.createDataFrame([], "source string, block int, takes array<struct<shard:int,turn:int>>")

    def draw(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        source = None if pd.isna(key[0]) else key[0]
        return draw_blocks(group, targets[source], seed).assign(source=source)

    draws = (
        sizes.groupBy(F.col("mix_source").alias("source"), F.col("mix_block").alias("block"))
        .agg(F.sum("mix_size").alias("words"))
        .groupBy("source")
        .applyInPandas(draw, "source string, turn int, block int, draw long")
    )
    checkpoint_root(spark)
    draws = draws.checkpoint()
    quotas = {row["source"]: row["n"] for row in draws.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted(quotas, key=lambda s: (s is None, s or ""))
    counts = np.array([quotas[s] for s in names], np.int64)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                begin, end = shard_quotas(counts, int(shard), shards, seed)
                yield pd.DataFrame(
                    {
                        "source": np.repeat(np.array(names, object), end - begin),
                        "draw": np.concatenate([np.arange(b, e) for b, e in zip(begin, end, strict=True)]),
                        "shard": int(shard),
                    }
                )

    dealt = spark.range(shards if names else 0).mapInPandas(deal, "source string, draw long, shard int")
    same = draws["source"].eqNullSafe(dealt["source"]) & (draws["draw"] == dealt["draw"])
    return (
        draws.join(dealt, same)
        .groupBy(draws["source"], draws["block"])
        .agg(F.sort_array(F.collect_list(F.struct("shard", "turn"))).alias("takes"))
    )


@dataclass
class Mix:
    """A planned mix: document sizes, the drawn blocks, and each source's size and target."""

    sizes: DataFrame
    takes: DataFrame
    source_sizes: dict[str | None, int]
    targets: dict[str | None, float]


def plan_corpus_mix(
    documents: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    blocks: int = BLOCKS,
    shards: int = SHARDS,
    seed: int = 11,
) -> Mix:
    """Measure all documents once and decide what the mix takes.

    Only a row per source reaches the driver. Documents without words count as
    part of their block; a source without any words is left out of the mix.
    """
    spark = documents.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    sizes = documents.select(
        F.col(id_col).alias("mix_id"),
        F.col(source_col).alias("mix_source"),
        block_of(F.col(id_col), blocks, seed).alias("mix_block"),
        word_count(F.col(text_col)).alias("mix_size"),
    ).checkpoint()
    totals = {r[0]: r[1] for r in sizes.groupBy("mix_source").agg(F.sum("mix_size")).collect()}
    targets = source_targets(totals)
    return Mix(sizes, plan_mix(sizes, targets, blocks, shards, seed), totals, targets)


def mix_documents(
    documents: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    blocks: int = BLOCKS,
    shards: int = SHARDS,
    seed: int = 11,
) -> DataFrame:
    """The mixed corpus with the columns of ``documents``: one partition per shard, shuffled inside.

    A document comes as often as its block was drawn, at most once per shard
    and pass, and not at all if its block was not.
    """
    mix = plan_corpus_mix(documents, id_col, source_col, text_col, blocks, shards, seed)
    takes = mix.takes.select(
        F.col("source").alias("_mix_source"), F.col("block").alias("_mix_block"), F.explode("takes").alias("_mix_take")
    )
    mine = documents[source_col].eqNullSafe(takes["_mix_source"]) & (
        block_of(documents[id_col], blocks, seed) == takes["_mix_block"]
    )
    shuffled = F.xxhash64(F.lit(seed), F.col("_mix_take.turn"), documents[id_col])
    return (
        documents.join(takes, mine)
        .withColumn("_mix_order", shuffled)
        .repartitionById(shards, F.col("_mix_take.shard"))
        .sortWithinPartitions("_mix_take.shard", "_mix_order")
        .drop("_mix_source", "_mix_block", "_mix_take", "_mix_order")
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, beside its source's size and target."""
    mix = plan_corpus_mix(spark.read.parquet(table_path(sf_dir, "documents")))
    per_source = spark.createDataFrame(
        [(s, mix.source_sizes[s], mix.targets[s]) for s in mix.targets],
        "source string, source_size long, target double",
    )
    sizes, takes = mix.sizes, mix.takes
    drawn = sizes["mix_source"].eqNullSafe(takes["source"]) & (sizes["mix_block"] == takes["block"])
    return (
        sizes.join(takes, drawn, "left")
        .drop("source")
        .join(F.broadcast(per_source), sizes["mix_source"].eqNullSafe(per_source["source"]))
        .select(
            F.col("mix_id").alias("doc_id"),
            F.col("mix_size").alias("size"),
            "source_size",
            "target",
            (F.col("mix_size") * F.coalesce(F.size("takes"), F.lit(0))).alias("taken"),
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents mixed to the target weights, with their columns unchanged."""
    return mix_documents(docs)
