"""Whitening, the n-gram join and source comparison against plain versions, on rows made up for the test."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tributary.llm.shingle_join import similar_groups
from tributary.llm.source_divergence import shares, source_divergence
from tributary.llm.spectrum import leading_eigenpairs
from tributary.llm.whitening import whiten

LOWER = {i: i + 32 for i in range(65, 91)}
VECTORS = "vec_id long, embedding array<float>, n string, component string"


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_eigenpairs_of_random_matrices(size):
    rows = np.random.default_rng(size).standard_normal((size, size))
    matrix = rows @ rows.T
    values, vectors = leading_eigenpairs(matrix, 8)
    want = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert np.allclose(values, want, rtol=0, atol=1e-13 * want[0])
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * want[0])


def test_equal_tiny_and_zero_eigenvalues():
    for entries, want in (([5, 5, 5, 1, 0, 0], [5, 5, 5, 1]), ([1e-300, 1e-301], [1e-300, 1e-301]), ([0, 0], []), ([1, 1 - 1e-13], [1, 1])):
        values, vectors = leading_eigenpairs(np.diag(np.array(entries, float)), 8)
        assert np.allclose(values, want, rtol=1e-10, atol=0)
        assert np.allclose(vectors @ vectors.T, np.eye(len(want)))


def test_whitening_equals_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((60, 9)) * np.arange(1, 10)).astype(np.float32)
    good[7] = good[8]
    rows = [(i, v.tolist(), "x", None) for i, v in enumerate(good)]
    odd = [None, [], [1.0] * 3, [None] * 9, [float("nan")] * 9, [float("inf")] + [0.0] * 8, [3e38] * 9]
    rows += [(100 + i, v, None, "y") for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, VECTORS).repartition(5)).orderBy("vec_id", "component").toPandas()
    x = np.floor(1024 * good.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    apart = x - sums / n
    values, vectors = np.linalg.eigh(apart.T @ apart / n)
    want = apart @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = found.whitened.to_numpy().reshape(n, 8)
    assert found.vec_id.tolist() == np.repeat(np.arange(n), 8).tolist()
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-9)
    assert found.deviation.tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), 8).tolist()
    assert np.allclose(found.explained[:8], values[::-1][:8] / values.sum())
    assert found.identity_error.max() < 1e-9


def test_whitening_without_variance_is_empty(spark):
    for rows in ([], [(1, None, "", "")], [(i, [1.0, 2.0], "", "") for i in range(4)]):
        assert whiten(spark.createDataFrame(rows, VECTORS)).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    rows = [(i, [float(i % 2) * 2.0**40, 1.0], "", "") for i in range(4)]
    assert [r.deviation for r in whiten(spark.createDataFrame(rows, VECTORS)).collect()] == [None] * 4


def plain_groups(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for key, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[key] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    group = {key: key for key in texts}

    def top(key):
        while group[key] != key:
            key = group[key]
        return key

    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return {key: (len(sets[key]), top(key)) for key in texts}


def test_join_equals_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=90)
    texts = [None, "", " \t\n", "One", "one", "two words", "Two words", "a b c d e f g h i j k", "a b c d e f g h i j k l"]
    for _ in range(120):
        copy = list(passage)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(passage[:60] + rng.choices(words, k=30)) for _ in range(60)]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 50))) for _ in range(60)]
    texts += [texts[40].upper(), texts[41], texts[41], "long text of many words " * 9000]
    rows = [(1000 - i, text, i, "clash") for i, text in enumerate(texts)]
    frame = spark.createDataFrame([*rows, (None, texts[41], 0, "")], "doc_id long, text string, key long, digest string")
    for count, percent in ((3, 90), (2, 80)):
        want = plain_groups({r[0]: r[1] for r in rows}, count, percent)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(frame.repartition(4), words=count, percent=percent).collect()}
        assert got.pop(None)[1] is None
        assert got == want


def test_join_of_an_empty_table_and_of_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert similar_groups(spark.createDataFrame([], schema)).count() == 0
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "another text"), (1, long), (2, long + " end"), (3, "another text")]
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, 1, 1), (1, 58, 1), (2, 59, 1), (3, 1, 1)]


def plain_divergence(rows: list, top: int) -> set:
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        uses[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    want = set()
    for lang, held in holders.items():
        kept = [term for term, docs in held.items() if docs >= 3]
        counts = {s: c for (name, s), c in uses.items() if name == lang}
        counts[None] = sum(counts.values(), Counter())
        total = {s: sum(c[t] for t in kept) + len(kept) for s, c in counts.items()}
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // total[s] for t in kept} for s, c in counts.items()}
        for s in counts.keys() - {None}:
            gaps = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in counts.keys() - {None, s}]
            high = [t for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            terms = [(-((p[s][t] - p[None][t]) ** 2 // p[None][t]), t.encode()) for t in high]
            for part, items in (("pair", sorted(gaps)), ("term", sorted(terms)[:top])):
                want |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return want


def test_divergence_equals_exact_arithmetic(spark):
    rng = random.Random(5)
    words = ["sea", "Boat", "ÉTÉ", "été", "日本", "tar-net", "oar2", "tide", "\U0001f600", "gull", "don't"]
    rows = [(" ".join(rng.choices(words[: 3 + i % 9], k=rng.randint(0, 30))), ["x", None, "y"][i % 3], ["b", "a", None, "é", ""][i % 5]) for i in range(90)]
    rows += [(None, "x", "only nulls"), ("", "lonely", "s"), ("rare", "lonely", "t"), ("sea " * 200_000, "x", "b")]
    frame = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, count int, term string")
    got = {tuple(r) for r in source_divergence(frame.repartition(4), top_terms=5).collect()}
    assert got == plain_divergence(rows, 5)


def test_shares_of_large_counts():
    for total in (12, 10**12 + 7):
        counts = [0, 5, total // 3, total - 1]
        assert shares(np.array(counts), total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]


def test_divergence_of_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
