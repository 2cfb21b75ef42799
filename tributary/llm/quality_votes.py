"""Quality scores by the votes of labelled neighbours.

A text is described by how often short sequences of character kinds occur in
it and by how much of it repeats. A truncated singular value decomposition of
labelled texts turns that into a short latent vector. Every document is compared with
all labelled vectors, and the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.text_bytes import IS_SPACE, WINDOW, text_buffer
from tributary.session import ship_package
from tributary.sources.tables import table_path

#: The kind of each byte, from 0 to 15; sequences of three kinds are the terms.
KINDS = np.full(256, 12, np.uint16)
for _kind, _characters in enumerate((b" ", b"\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"|", b"#$%&*<>", b"!", b"?", b"'\"-")):
    KINDS[list(_characters)] = _kind
KINDS[128:] = 13
TERMS = 4096

#: Length in bytes of the passages that are looked for again in the same text.
PASSAGE = 24
REPEAT_WEIGHT = 1.0


def describe(texts: pa.Array) -> np.ndarray:
    """A unit vector per text: square roots of term shares, then the share of repeated and of new passages."""
    data, offsets = text_buffer(texts)
    rows = len(offsets) - 1
    counts = np.zeros((rows, TERMS), np.float32)
    again, total = np.zeros(rows), np.zeros(rows)
    for row in range(rows):
        text = data[offsets[row] : offsets[row + 1]]
        passages = []
        for begin in range(0, len(text), WINDOW):
            part = text[begin : begin + WINDOW + PASSAGE]
            kinds = KINDS[part]
            terms = (kinds[:-2] << 8 | kinds[1:-1] << 4 | kinds[2:])[:WINDOW] if len(part) > 2 else np.zeros(0, np.uint16)
            counts[row] += np.bincount(terms, minlength=TERMS)
            if len(part) > PASSAGE:
                key = part.astype(np.uint64)
                for step in (1, 2, 4, 8):
                    key = key[:-step] * np.uint64(0x9E3779B97F4A7C15) + (key[step:] ^ (key[step:] >> np.uint64(29)))
                key = key[:-8] * np.uint64(0xC2B2AE3D27D4EB4F) + key[8:]
                starts = np.flatnonzero(IS_SPACE[part[: len(key)]])
                passages.append(key[starts[starts < WINDOW]])
        if passages:
            keys = np.concatenate(passages)
            total[row] = len(keys)
            again[row] = len(keys) - len(np.unique(keys))
    counts = np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True)))
    share = (again / np.maximum(1, total))[:, None]
    return np.hstack([counts, REPEAT_WEIGHT * np.sqrt(share), REPEAT_WEIGHT * np.sqrt(1 - share)]).astype(np.float32)


@dataclass
class Voters:
    """Labelled texts as latent vectors: the projection, the unit vectors and their labels."""

    mean: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 15

    def project(self, described: np.ndarray) -> np.ndarray:
        latent = (described - self.mean) @ self.basis
        return latent / np.maximum(1e-9, np.linalg.norm(latent, axis=1, keepdims=True))

    def score(self, texts: pa.Array, block: int = 512) -> np.ndarray:
        """The share of the neighbours' votes for label 1; one half without any voter."""
        scores = np.full(len(texts), 0.5)
        k = min(self.neighbours, len(self.labels))
        for begin in range(0, len(texts) if k else 0, block):
            near = self.project(describe(texts[begin : begin + block])) @ self.vectors.T
            best = np.argpartition(near, -k, axis=1)[:, -k:]
            votes = np.maximum(np.take_along_axis(near, best, 1), 1e-6).astype(np.float64) ** 4
            scores[begin : begin + len(near)] = np.clip((votes * self.labels[best]).sum(1) / votes.sum(1), 0, 1)
        return scores


def latent_voters(described: np.ndarray, labels: np.ndarray, dims: int = 32, seed: int = 3) -> Voters:
    """Decompose the labelled texts by a randomised truncated SVD and keep them as voters."""
    if not len(labels):
        return Voters(np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)), labels)
    mean = described.mean(0)
    centred = described - mean
    dims = min(dims, *centred.shape)
    probe = centred @ np.random.default_rng(seed).normal(size=(centred.shape[1], dims + 8)).astype(np.float32)
    for _ in range(3):
        probe = centred @ (centred.T @ np.linalg.qr(probe)[0])
    span = np.linalg.qr(probe)[0]
    basis = np.linalg.svd(span.T @ centred, full_matrices=False)[2][:dims].T
    voters = Voters(mean, basis, np.zeros((0, 0)), labels)
    voters.vectors = voters.project(described)
    return voters


def fit_voters(
    documents: DataFrame, labels: DataFrame, max_texts: int = 3000, id_col: str = "doc_id", text_col: str = "text"
) -> Voters:
    """Take at most ``max_texts`` labelled documents, drawn by a hash of their id, as voters.

    ``labels`` has the id and a column ``quality`` of 0 or 1; nulls are left out.
    """
    ship_package(documents.sparkSession)
    sample = (
        labels.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("labelled"), F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("labelled"), "labelled", "quality")
        .limit(max_texts)
    )
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), F.col("id") == F.col("labelled")
    )

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                yield pa.record_batch(
                    {
                        "id": part.column("id").cast(pa.string()),
                        "quality": part.column("quality"),
                        "vector": pa.array(
                            [v.astype(np.float16).tobytes() for v in describe(part.column("text"))], pa.binary()
                        ),
                    }
                )

    found = (
        texts.select("id", "text", "quality")
        .mapInArrow(vectors, "id string, quality double, vector binary")
        .toArrow()
        .sort_by([("id", "ascending"), ("quality", "ascending")])
    )
    described = np.array([np.frombuffer(v.as_py(), np.float16) for v in found["vector"]], np.float32)
    return latent_voters(described, found["quality"].to_numpy())


def quality_score(voters: Voters, text: Column) -> Column:
    """How far a text's labelled neighbours speak for good quality, from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(voters.score(texts), pa.float64())

    return score(text)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, with a fifth of the ids held out of the voters.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3 on).
    """
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out)
    voters = fit_voters(documents, labels)
    return documents.select(
        "doc_id", held_out.alias("held_out"), quality_score(voters, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
