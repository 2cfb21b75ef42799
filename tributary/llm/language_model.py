"""Log probabilities of texts under a hashed maximum-entropy language model.

The model predicts each token in two steps: first its class, by a softmax over
weights of hashed features of the tokens before it (each of the last three, and
the last two together), then the token within its class, by its smoothed share
of the class's occurrences. Frequent words get classes by the company they
keep, all other words share one class, and the end of a text is a class of its
own. Every task makes gradient updates over its own texts, and the weights that
the tasks reach are averaged between passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.text_bytes import mix, slices, text_buffer, word_hashes
from tributary.session import checkpoint_root, ship_package
from tributary.sources.tables import table_path

#: Words with a class by company, words whose counts every task holds, classes, and rows of feature weights.
FREQUENT = 4096
COUNTED = 1 << 18
CLASSES = 32
RARE, END = CLASSES - 2, CLASSES - 1
FEATURES = 1 << 14
#: The token at the end of each text, and what stands for words outside the counted ones.
END_TOKEN = np.uint64(1)
OTHER = np.uint64(2)
BLOCKS = 16
STEP = 4096


def text_tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some texts at a time: the first one's number, their tokens end to end, and where each begins."""
    data, offsets = text_buffer(texts)
    for first, last in slices(len(offsets) - 1, offsets):
        at = offsets[first : last + 1] - offsets[first]
        hashes, places = word_hashes(np.insert(data[offsets[first] : offsets[last]], at[1:], 0x20))
        bounds = np.searchsorted(places, at + np.arange(len(at)))
        yield first, np.insert(hashes, bounds[1:], END_TOKEN), bounds + np.arange(len(bounds))


@dataclass
class Vocabulary:
    """The counted words in the order of their hashes, with classes and counts; totals of all tokens."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    distinct: int
    class_mass: np.ndarray

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's place among the counted words, and whether it is one."""
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return at, self.words[at] == tokens


def feature_rows(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Four feature rows for each token; what lies before the text's start is one value of its own."""
    place = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts))
    before = [np.where(place >= k, np.concatenate([np.zeros(k, np.uint64), tokens])[: len(tokens)], 0) for k in (1, 2, 3)]
    pair = before[0] * np.uint64(0x9E3779B97F4A7C15) + before[1]
    keys = np.stack([*before, pair], 1) + np.arange(1, 5, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mix(keys) >> np.uint64(50)).astype(np.int32)


def class_log_odds(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log probabilities of all classes after each token's context."""
    scores = np.take(weights, rows[:, 0], 0) + weights[FEATURES]
    for column in rows.T[1:]:
        scores += np.take(weights, column, 0)
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def descend(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """One gradient update on a batch of tokens, with a step size per feature."""
    error = np.exp(class_log_odds(weights, rows))
    error[np.arange(len(classes)), classes] -= 1
    order = np.argsort(rows.astype(np.uint16), axis=None, kind="stable")
    flat = rows.ravel()[order]
    new = np.concatenate([[True], flat[1:] != flat[:-1]])
    group = np.empty(len(flat), np.int64)
    group[order] = np.cumsum(new) - 1
    group = group.reshape(rows.shape).T.ravel()
    shares = np.tile(error.T.astype(np.float64), (1, rows.shape[1]))
    pull = np.stack([np.bincount(group, share) for share in shares], 1)
    pull = np.vstack([pull, error.sum(0)]).astype(np.float32)
    found = np.append(flat[new], FEATURES)
    squares[found] += (pull**2).mean(1)
    weights[found] -= pull * (rate / np.sqrt(squares[found]))[:, None]


def count_tokens(documents: DataFrame) -> DataFrame:
    """How often each token occurs in the texts to learn from; ``documents`` has learn and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, _ in text_tokens(batch.column("text")):
                words, counts = np.unique(tokens, return_counts=True)
                yield pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(counts.astype(np.int64))})

    return (
        documents.where("learn").select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    )


def _company(documents: DataFrame, words: np.ndarray) -> np.ndarray:
    """For each frequent word, the sum of random vectors of the frequent words around it."""
    signs = np.random.default_rng(9).choice([-1.0, 1.0], (len(words), 16))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(words), 16))
        for batch in batches:
            for _, tokens, _ in text_tokens(batch.column("text")):
                at = np.searchsorted(words, tokens)
                at = at[words[np.minimum(at, len(words) - 1)] == tokens] if len(words) else at[:0]
                if len(at) > 1:
                    for dim in range(16):
                        near = signs[at, dim]
                        around = np.concatenate([near[1:], [0]]) + np.concatenate([[0], near[:-1]])
                        total[:, dim] += np.bincount(at, around, len(words))
        yield pa.record_batch({"word": pa.array(np.arange(len(words))), **{f"d{k}": pa.array(total[:, k]) for k in range(16)}})

    columns = [f"d{k}" for k in range(16)]
    found = (
        documents.where("learn").select("text")
        .mapInArrow(gather, "word long, " + ", ".join(f"{c} double" for c in columns))
        .groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    )
    out = np.zeros((len(words), 16))
    out[found["word"].to_numpy()] = np.stack([found[c].to_numpy() for c in columns], 1) if len(found) else 0
    return out / np.maximum(1e-9, np.linalg.norm(out, axis=1, keepdims=True))


def group_words(vectors: np.ndarray, groups: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means: the group of each vector."""
    centres = vectors[np.random.default_rng(4).permutation(len(vectors))[:groups]]
    own = np.zeros(len(vectors), np.int64)
    for _ in range(rounds if len(vectors) else 0):
        own = (vectors @ centres.T).argmax(1)
        sums = np.stack([np.bincount(own, vectors[:, k], len(centres)) for k in range(vectors.shape[1])], 1)
        centres = sums / np.maximum(1e-9, np.linalg.norm(sums, axis=1, keepdims=True))
    return own


def build_vocabulary(documents: DataFrame, counts: DataFrame) -> Vocabulary:
    """Put the most frequent words into classes; at most COUNTED words reach the driver."""
    total = counts.agg(F.sum("n"), F.count("n")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(COUNTED).toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(words)
    classes = np.full(len(words), RARE)
    frequent = np.sort(words[:FREQUENT][words[:FREQUENT] != END_TOKEN])
    groups = group_words(_company(documents, frequent), RARE)
    words, n = words[order], n[order]
    classes[np.searchsorted(words, frequent)] = groups
    classes[words == END_TOKEN] = END
    mass = np.bincount(classes, n + 1, CLASSES).astype(float)
    tokens, distinct = int(total[0] or 0), int(total[1])
    # Everything outside the counted words, with one share for words never seen.
    mass[RARE] += tokens - n.sum() + distinct - len(n) + 1
    if not len(words):
        words, n, classes = np.array([END_TOKEN]), np.zeros(1, np.int64), np.array([END])
        mass[END] = 1
    return Vocabulary(words, n, classes, tokens, distinct, np.maximum(mass, 1))


def train_weights(documents: DataFrame, vocabulary: Vocabulary, passes: int = 2, rate: float = 0.15) -> np.ndarray:
    """Average the weights that gradient updates reach in each task, pass by pass."""
    weights = np.zeros((FEATURES + 1, CLASSES), np.float32)
    weights[FEATURES] = np.log(vocabulary.class_mass / vocabulary.class_mass.sum())
    texts = documents.where("learn").select("text")

    for _ in range(passes):

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            mine, squares, seen = start.copy(), np.ones(len(start), np.float32), 0
            for batch in batches:
                for _, tokens, starts in text_tokens(batch.column("text")):
                    at, known = vocabulary.find(tokens)
                    classes = np.where(known, vocabulary.classes[at], RARE)
                    rows = feature_rows(np.where(known, tokens, OTHER), starts)
                    seen += len(tokens)
                    for begin in range(0, len(tokens), STEP):
                        descend(mine, squares, rows[begin : begin + STEP], classes[begin : begin + STEP], rate)
            if seen:
                parts = [(part * np.float32(seen)).tobytes() for part in np.array_split(mine, BLOCKS)]
                yield pa.record_batch(
                    {
                        "part": pa.array(range(BLOCKS), pa.int32()),
                        "branch": pa.array([seen % 64] * BLOCKS, pa.int32()),
                        "seen": pa.array([float(seen)] * BLOCKS),
                        "weights": pa.array(parts, pa.binary()),
                    }
                )

        def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen, first = None, 0.0, None
            for batch in rows:
                for block, n in zip(batch.column("weights"), batch.column("seen").to_pylist(), strict=True):
                    values = np.frombuffer(block.as_py(), np.float32)
                    total, seen = values + (0 if total is None else total), seen + n
                first = first or (batch.slice(0, 1) if len(batch) else None)
            yield pa.record_batch(
                {
                    "part": first.column("part"),
                    "branch": first.column("branch"),
                    "seen": pa.array([seen]),
                    "weights": pa.array([total.tobytes()], pa.binary()),
                }
            )

        schema = "part int, branch int, seen double, weights binary"
        reached = texts.mapInArrow(learn, schema).groupBy("part", "branch").applyInArrow(_whole(add), schema)
        parts = reached.groupBy("part").applyInArrow(_whole(add), schema).toArrow().sort_by("part")
        if len(parts):
            sums = [np.frombuffer(b.as_py(), np.float32) / n for b, n in zip(parts["weights"], parts["seen"].to_pylist(), strict=True)]
            weights = np.concatenate(sums).reshape(-1, CLASSES)
    return weights


def _whole(add):
    """Adapt a function of record batches to a group that arrives as a table."""
    return lambda table: pa.Table.from_batches(add(iter(table.to_batches())))


def score_texts(documents: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """Score every text under the model and under plain smoothed word counts.

    ``documents`` has id and text. Words outside the counted ones are looked up
    by a join, so each is scored with its true count.
    """
    base = np.log10(vocabulary.tokens + vocabulary.distinct + 1)
    inside = np.log10(vocabulary.class_mass)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, starts in text_tokens(batch.column("text")):
                at, known = vocabulary.find(tokens)
                classes = np.where(known, vocabulary.classes[at], RARE)
                rows = feature_rows(np.where(known, tokens, OTHER), starts)
                seen = np.log10(np.where(known, vocabulary.counts[at], 0) + 1)
                value = seen - inside[classes]
                for begin in range(0, len(tokens), STEP):
                    part = classes[begin : begin + STEP]
                    odds = class_log_odds(weights, rows[begin : begin + STEP])
                    value[begin : begin + STEP] += odds[np.arange(len(part)), part] / np.log(10)
                heads = starts[:-1]
                other = np.flatnonzero(~known)
                yield pa.record_batch(
                    {
                        "id": batch.column("id").slice(first, len(heads)),
                        "n_tokens": pa.array(np.diff(starts)),
                        "n_known": pa.array(np.add.reduceat((known & (seen > 0)).astype(np.int64), heads)),
                        "base_score": pa.array(np.add.reduceat(seen - base, heads)),
                        "score": pa.array(np.add.reduceat(value, heads)),
                        "others": pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(other, starts).astype(np.int32)), pa.array(tokens[other].view(np.int64))
                        ),
                    }
                )

    kind = documents.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, n_known long, base_score double, score double, others array<long>"
    scored = documents.select("id", "text").mapInArrow(score, schema).checkpoint()
    totals = ("n_tokens", "n_known", "base_score", "score")
    own = scored.select("id", *totals)
    rare = (
        scored.select("id", F.explode("others").alias("word"))
        .join(counts, "word")
        .select(
            "id",
            F.lit(0).cast("long").alias("n_tokens"),
            F.lit(1).cast("long").alias("n_known"),
            F.log10(F.col("n") + 1).alias("base_score"),
            F.log10(F.col("n") + 1).alias("score"),
        )
    )
    return own.union(rare).groupBy("id").agg(*(F.sum(c).alias(c) for c in totals))


def document_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document, with a seventh of the ids held out of training."""
    ship_package(spark)
    checkpoint_root(spark)
    held_out = F.crc32(F.col("id").cast("string")) % 7 == 2
    documents = spark.read.parquet(table_path(sf_dir, "documents")).select(F.col("doc_id").alias("id"), "text")
    documents = documents.withColumn("learn", ~held_out)
    counts = count_tokens(documents).checkpoint()
    vocabulary = build_vocabulary(documents, counts)
    weights = train_weights(documents, vocabulary)
    return score_texts(documents, counts, vocabulary, weights).select(
        F.col("id").alias("doc_id"),
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
