"""Toxicity scores from averaged subword embeddings.

A text is the average of the embeddings of the character n-grams inside its
words; a linear softmax on that average gives the probability that the text is
toxic. Embeddings and softmax are trained together. A misspelt or inflected
word that training never saw still shares most of its n-grams, and so most of
its vector, with the words it comes from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.text_bytes import gram_windows, row_sums, text_buffer
from tributary.session import ship_package
from tributary.sources.tables import table_path

#: Lengths in bytes of the n-grams, and the number of embeddings as a power of two.
LENGTHS = (3, 4, 6)
BITS = 18

#: Scores from here on count as toxic.
TOXIC_FROM = 0.3


@dataclass
class SubwordModel:
    """``pull``: each n-gram's embedding times the softmax direction; ``bias``: log odds of an empty text."""

    pull: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_buffer(texts)
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for begin, grams in gram_windows(data, offsets, LENGTHS, BITS):
            value = sum(self.pull[bucket] * ok for bucket, ok in grams)
            row_sums(value, begin, offsets, total)
            row_sums(sum(ok.astype(np.uint8) for _, ok in grams), begin, offsets, count)
        return 1 / (1 + np.exp(-(self.bias + total / np.maximum(count, 1))))


def gram_shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams and each bucket's share of them."""
    data, offsets = text_buffer(pa.array([text], pa.string()))
    found = [
        np.unique(np.concatenate([bucket[ok] for bucket, ok in grams]), return_counts=True)
        for _, grams in gram_windows(data, offsets, LENGTHS, BITS)
    ]
    if not found:
        return np.zeros(0, np.uint32), np.zeros(0, np.float32)
    buckets, where = np.unique(np.concatenate([b for b, _ in found]), return_inverse=True)
    counts = np.bincount(where, np.concatenate([c for _, c in found]), len(buckets))
    return buckets, (counts / max(1.0, counts.sum())).astype(np.float32)


def train(
    rows: list[tuple[np.ndarray, np.ndarray]],
    toxic: np.ndarray,
    dims: int = 4,
    steps: int = 36_000,
    rate: float = 10.0,
    least_texts: int = 8,
    seed: int = 7,
) -> SubwordModel:
    """Fit embeddings and softmax by about ``steps`` stochastic gradient steps, one text each.

    N-grams of fewer than ``least_texts`` texts keep a zero vector. The model
    averages what the second half of the epochs reach, which steadies it. With
    no texts at all every score is one half.
    """
    rng = np.random.default_rng(seed)
    seen = np.zeros(1 << BITS, np.int32)
    for buckets, _ in rows:
        seen[buckets] += 1
    usable = seen >= least_texts
    rows = [(b[usable[b]], w[usable[b], None]) for b, w in rows]
    vectors = np.zeros((1 << BITS, dims), np.float32)
    squares = np.full(1 << BITS, 1e-8, np.float32)
    out = rng.normal(0, 1, dims).astype(np.float32)
    share = min(max(float(toxic.mean()), 1e-3), 1 - 1e-3) if len(toxic) else 0.5
    base = np.log(share / (1 - share))
    pulls = np.zeros(1 << BITS, np.float32)
    epochs = min(60, max(2, round(steps / max(1, len(rows)))))
    for epoch in range(epochs):
        for i in rng.permutation(len(rows)):
            buckets, weights = rows[i]
            if not len(buckets):
                continue
            mine = vectors[buckets]
            mean = (mine * weights).sum(0)
            error = 1 / (1 + np.exp(-(base + float(mean @ out)))) - toxic[i]
            pull = weights * error
            squares[buckets] += (pull[:, 0]) ** 2
            scale = rate / np.sqrt(squares[buckets])[:, None]
            vectors[buckets] = mine - scale * pull * out
            out -= np.float32(0.01 * error) * mean
        if epoch >= epochs // 2:
            pulls += vectors @ out / (epochs - epochs // 2)
    return SubwordModel(pulls, float(base))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_texts: int = 6000, id_col: str = "doc_id", text_col: str = "text"
) -> SubwordModel:
    """Train on at most ``max_texts`` labelled documents, drawn by a hash of their id.

    ``labels`` has the id and a column ``toxic`` of 0 or 1; nulls are left out.
    Only the n-gram shares of the sample reach the driver.
    """
    ship_package(documents.sparkSession)
    sample = (
        labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("labelled"), F.col("toxic").cast("double").alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled", "toxic")
        .limit(max_texts)
    )
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), F.col("id") == F.col("labelled")
    )

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [gram_shares(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch(
                {
                    "id": batch.column("id").cast(pa.string()),
                    "toxic": batch.column("toxic"),
                    "buckets": pa.array([b.astype(np.uint32).tobytes() for b, _ in grams], pa.binary()),
                    "shares": pa.array([w.tobytes() for _, w in grams], pa.binary()),
                }
            )

    found = (
        texts.select("id", "text", "toxic")
        .mapInArrow(shares, "id string, toxic double, buckets binary, shares binary")
        .toArrow()
        .sort_by([("id", "ascending"), ("toxic", "ascending")])
    )
    rows = [
        (np.frombuffer(b.as_py(), np.uint32), np.frombuffer(w.as_py(), np.float32))
        for b, w in zip(found["buckets"], found["shares"], strict=True)
    ]
    return train(rows, found["toxic"].to_numpy())


def toxicity_score(model: SubwordModel, text: Column) -> Column:
    """The probability from 0 to 1 that each text is toxic; null and empty texts get the share of toxic texts."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the ids held out of training.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3 on).
    """
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out)
    model = fit_toxicity(documents, labels)
    return documents.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold, with their columns unchanged.

    Where the labels teach nothing, for instance because there are none, all documents stay.
    """
    model = fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    if not model.pull.any():
        return docs
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC_FROM)
