"""Exact top-k search by BM25 over an inverted index with block maxima.

Tasks index the documents they read as shards of their own. In a shard,
documents with the same leading word lie together and form blocks, and the
index holds the largest weight of each common term in each block. A search leaves
out blocks, then documents, whose upper bounds cannot reach the k-th best score,
so what it skips cannot change the result. Similar queries go together. Shards
score with the statistics of the whole corpus, which makes merging them exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.language_model import text_tokens
from tributary.session import checkpoint_root, ship_package
from tributary.sources.tables import table_path

K1, B = 1.2, 0.75
#: Documents in a block, tokens in a shard, and query terms that are sent to the tasks at a time.
BLOCK = 32
SHARD_TOKENS = 3_000_000
QUERY_TERMS = 1_000_000
#: A term is common in a shard if more than one in this many documents has it.
COMMON = 16
#: Queries searched together, and the postings and documents they may touch in a shard.
GROUP = 64
GROUP_WORK = 4_000_000

INDEX = "ids binary, lengths binary, terms binary, starts binary, docs binary, counts binary, copies binary"


def term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The distinct words of each text, how often each occurs, and the number of words."""
    for _, tokens, starts in text_tokens(texts):
        for begin, end in zip(starts[:-1], starts[1:], strict=True):
            yield *np.unique(tokens[begin : end - 1], return_counts=True), int(end - begin - 1)


def build_shard(ids: list[int], found: list[tuple[np.ndarray, np.ndarray, int]]) -> dict[str, bytes]:
    leading = [int(terms[counts.argmax()]) if len(terms) else 0 for terms, counts, _ in found]
    order = sorted(range(len(ids)), key=lambda i: (leading[i], found[i][2]))
    terms = np.concatenate([found[i][0] for i in order])
    counts = np.concatenate([found[i][1] for i in order])
    docs = np.repeat(np.arange(len(order), dtype=np.int32), [len(found[i][0]) for i in order])
    by_term = np.argsort(terms, kind="stable")
    # How many documents with smaller ids have the same words as often.
    seen: dict[bytes, int] = {}
    copies = np.zeros(len(ids), np.int32)
    for i in sorted(range(len(ids)), key=ids.__getitem__):
        content = blake2b(found[i][0].tobytes() + found[i][1].tobytes(), digest_size=16).digest()
        copies[i] = seen[content] = seen.get(content, -1) + 1
    distinct, starts = np.unique(terms[by_term], return_index=True)
    return {
        "ids": np.array([ids[i] for i in order], np.int64).tobytes(),
        "lengths": np.array([found[i][2] for i in order], np.int64).tobytes(),
        "terms": distinct.tobytes(),
        "starts": np.append(starts, len(terms)).astype(np.int64).tobytes(),
        "docs": docs[by_term].tobytes(),
        "counts": np.minimum(counts[by_term], 2**31 - 1).astype(np.int32).tobytes(),
        "copies": copies[order].tobytes(),
    }


def build_index(documents: DataFrame) -> DataFrame:
    """One row per shard. ``documents`` has a whole-number id and text; rows without an id are left out."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, tokens = [], [], 0
        for batch in batches:
            for key, entry in zip(batch.column("id").to_pylist(), term_counts(batch.column("text")), strict=True):
                ids.append(key)
                found.append(entry)
                tokens += entry[2]
                if tokens >= SHARD_TOKENS:
                    yield pa.RecordBatch.from_pylist([build_shard(ids, found)])
                    ids, found, tokens = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([build_shard(ids, found)])

    return documents.where("id IS NOT NULL").select(F.col("id").cast("long"), "text").mapInArrow(index, INDEX)


class Shard:
    """A shard ready for searches.

    The terms of a query are split at a pivot. Rare terms are looked up in their
    postings. Common ones only count with their block maxima at first; blocks that
    cannot reach the k-th best score even so are left out.
    """

    def __init__(self, row: dict[str, bytes], mean_length: float) -> None:
        def read(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(row[name], kind)

        self.ids, self.terms, self.starts = read("ids", np.int64), read("terms", np.uint64), read("starts", np.int64)
        self.docs, self.copies = read("docs", np.int32), read("copies", np.int32)
        norm = K1 * (1 - B + B * read("lengths", np.int64) / mean_length)
        counts = read("counts", np.int32)
        self.weights = counts * (K1 + 1) / (counts + norm[self.docs])
        sizes = np.diff(self.starts)
        by_doc = np.argsort(self.docs.astype(np.uint16) if len(self.ids) <= 1 << 16 else self.docs, kind="stable")
        self.doc_terms = np.repeat(np.arange(len(self.terms), dtype=np.int32), sizes)[by_doc]
        self.doc_weights = self.weights[by_doc]
        self.doc_starts = np.append(0, np.cumsum(np.bincount(self.docs, minlength=len(self.ids))))
        common = np.flatnonzero(sizes * COMMON > len(self.ids))
        self.common = np.full(len(self.terms), -1, np.int32)
        self.common[common] = np.arange(len(common))
        blocks = -(-len(self.ids) // BLOCK)
        self.table = np.zeros((blocks * BLOCK, len(common)), np.float32)
        postings, lengths = _ranges(self.starts[common], self.starts[common + 1])
        self.table[self.docs[postings], np.repeat(np.arange(len(common)), lengths)] = self.weights[postings]
        self.table = self.table.reshape(blocks, BLOCK, len(common))
        self.most = self.table.max(1)
        # Rounding in 32 bits cannot change a sum by a larger share than this.
        self.slack = 1 + (len(common) + 8) * 2.0**-22
        self.factors = np.zeros(len(self.terms))

    def find(self, terms: np.ndarray) -> np.ndarray:
        """The place of each term here, -1 for none."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, best: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Merge the documents here into ``best``: ids and scores of the k best for each query, ties by id.

        A query is the places of its terms in ascending order, and their factors.
        """
        at, factors = (np.concatenate(part) for part in zip(*queries, strict=True))
        query = np.repeat(np.arange(len(queries)), [len(own) for own, _ in queries])
        column = self.common[at]
        asked = np.zeros((len(queries), self.most.shape[1]), np.float32)
        asked[query[column >= 0], column[column >= 0]] = factors[column >= 0]
        at, factors, query = at[column < 0], factors[column < 0], query[column < 0]
        postings, lengths = _ranges(self.starts[at], self.starts[at + 1])
        width = len(self.most) * BLOCK
        gains = self.weights[postings] * np.repeat(factors, lengths)
        scores = np.bincount(np.repeat(query * width, lengths) + self.docs[postings], gains, len(queries) * width)
        scores = scores.reshape(len(queries), -1, BLOCK)

        least = np.array([max(own[-1] - 1e-6, 1e-12) if len(own) >= k else 1e-12 for _, own in best])
        bound = (scores.max(2) + asked @ self.most.T) * self.slack
        visited = np.flatnonzero((bound >= least[:, None]).any(0))
        table = self.table if len(visited) == len(self.table) else self.table[visited]
        scores = scores[:, visited].reshape(len(queries), -1) + asked @ table.reshape(-1, table.shape[2]).T
        scores *= self.slack
        docs = (visited[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        for i, (at, factors) in enumerate(queries):
            left = np.flatnonzero(scores[i] >= least[i])
            # Copies of k documents with smaller ids cannot be among the k best.
            left = left[self.copies[docs[left]] < k]
            if len(left) > k:
                near = scores[i, left]
                left = left[near * self.slack**2 >= np.partition(near, -k)[-k] - 1e-6]
            if len(left):
                self.factors[at] = factors
                best[i] = self.merge(docs[left], k, *best[i])
                self.factors[at] = 0

    def merge(self, docs: np.ndarray, k: int, best_ids: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score some documents in full and keep the k best."""
        postings, lengths = _ranges(self.doc_starts[docs], self.doc_starts[docs + 1])
        gains = self.doc_weights[postings] * self.factors[self.doc_terms[postings]]
        best_ids = np.append(best_ids, self.ids[docs])
        best = np.append(best, np.bincount(np.repeat(np.arange(len(docs)), lengths), gains, len(docs)))
        first = np.lexsort((best_ids, -np.round(best, 6)))[:k]
        return best_ids[first], best[first]


def search_shard(
    shard: Shard, at: np.ndarray, idf: np.ndarray, starts: np.ndarray, k: int, best: list[tuple[np.ndarray, np.ndarray]]
) -> None:
    """Search a shard for many queries, a group of similar ones at a time, so that they leave out the same blocks."""
    sizes = np.append(np.diff(shard.starts), 0)[at]
    work = np.add.reduceat(sizes, starts[:-1]) + len(shard.ids)
    groups, load = [], 0
    # The lowest factor is that of the most frequent term.
    for i in np.argsort(np.minimum.reduceat(idf, starts[:-1]), kind="stable").tolist():
        if not groups or len(groups[-1]) == GROUP or load + work[i] > GROUP_WORK:
            groups.append([])
            load = 0
        groups[-1].append(i)
        load += work[i]
    for group in groups:
        queries = []
        for i in group:
            own = slice(starts[i], starts[i + 1])
            here = at[own] >= 0
            queries.append((at[own][here], idf[own][here]))
        found = [best[i] for i in group]
        shard.search(queries, k, found)
        for i, own in zip(group, found, strict=True):
            best[i] = own


def _ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of some ranges end to end, and the length of each range."""
    lengths = ends - begins
    shift = np.repeat(begins - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(lengths) else begins, lengths)
    return np.arange(len(shift)) + shift, lengths


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for each query: query_id, rank, doc_id and score.

    ``queries`` has a distinct id and text. A query is the set of its words; one without any
    word in the corpus finds nothing. Queries go to the tasks in blocks of a
    bounded number of terms.
    """
    spark = index.sparkSession

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts = np.frombuffer(row["starts"], np.int64)
                terms = np.append(np.frombuffer(row["terms"], np.int64), 0)
                lengths = np.frombuffer(row["lengths"], np.int64)
                yield pa.record_batch(
                    {
                        "term": pa.array(terms),
                        "texts": pa.array(np.append(np.diff(starts), len(lengths))),
                        "words": pa.array(np.append(np.zeros(len(terms) - 1, np.int64), lengths.sum())),
                    }
                )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms.view(np.int64) for terms, _, _ in term_counts(batch.column("text"))]
            yield pa.record_batch({"id": batch.column("id"), "terms": pa.array(found, pa.list_(pa.int64()))})

    statistics = (
        index.select("starts", "terms", "lengths")
        .mapInArrow(measure, "term long, texts long, words long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("words").alias("words"))
        .checkpoint()
    )
    whole = statistics.where("term = 0").first()
    texts, mean_length = (whole["texts"], max(1.0, whole["words"] / whole["texts"])) if whole else (0, 1.0)
    asked = queries.select(F.col("id").cast("long"), "text").mapInArrow(split, "id long, terms array<long>")
    idf = F.log1p((F.lit(texts) - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    weighted = (
        asked.select("id", F.explode("terms").alias("term"))
        .join(statistics.where("term <> 0"), "term")
        .select("id", "term", idf.alias("idf"))
        .checkpoint()
    )
    n_blocks = max(1, -(-weighted.count() // QUERY_TERMS))
    found = []
    for number in range(n_blocks):
        block = weighted.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == number).toArrow()
        block = block.sort_by([("id", "ascending"), ("term", "ascending")])
        names, starts = np.unique(block["id"].to_numpy(), return_index=True)
        sent = spark.sparkContext.broadcast(
            (names, np.append(starts, len(block)), block["term"].to_numpy().view(np.uint64), block["idf"].to_numpy())
        )

        def look_up(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names, starts, terms, idf = sent.value
            wanted, place = np.unique(terms, return_inverse=True)
            best = [(np.zeros(0, np.int64), np.zeros(0))] * len(names)
            for batch in batches:
                for row in batch.to_pylist():
                    shard = Shard(row, mean_length)
                    if len(names):
                        search_shard(shard, shard.find(wanted)[place], idf, starts, k, best)
            if len(names):
                yield pa.record_batch(
                    {
                        "query_id": pa.array(np.repeat(names, [len(ids) for ids, _ in best])),
                        "doc_id": pa.array(np.concatenate([ids for ids, _ in best])),
                        "score": pa.array(np.concatenate([scores for _, scores in best])),
                    }
                )

        found.append(index.mapInArrow(look_up, "query_id long, doc_id long, score double").checkpoint())
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    best = Window.partitionBy("query_id").orderBy(F.round("score", 6).desc(), "doc_id")
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches among all documents for every document whose id is divisible by 100."""
    ship_package(spark)
    checkpoint_root(spark)
    documents = spark.read.parquet(table_path(sf_dir, "documents")).select(F.col("doc_id").alias("id"), "text")
    index = build_index(documents).checkpoint()
    return search(index, documents.where("id % 100 = 0"))
