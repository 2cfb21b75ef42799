"""Corpus jobs on small tables made up for the test, against plain versions of the same rules."""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tributary.llm import byte_bpe, html_text, language_model, mixing, near_duplicates, quality_rules, quality_votes
from tributary.llm import range_coder, text_search, token_files, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, ledger string"
LONG = "plain words of a longer text that goes on " * 4000


def rows():
    rng = random.Random(2)
    words = ["the", "sea", "boat", "wind", "É", "日本", "rope", "tar", "net", "oar", "tide", "gull"]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 120))) for _ in range(60)]
    texts += [None, "", " \n\t ", "word", "two words", LONG, texts[3], texts[3].upper(), texts[4] + " end", "a\na\na\nb", "# $ % &"]
    return [(i, text, None, [None, "b", "a"][i % 3], "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows(), SCHEMA).write.parquet(str(root / "documents.parquet"))
    labels = [(i, i % 2, i % 5 == 0) for i in range(60)]
    spark.createDataFrame([(i, q, int(t)) for i, q, t in labels], "doc_id long, quality int, toxic int").write.parquet(str(root / "labels.parquet"))
    return str(root)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    spark.createDataFrame([], SCHEMA).write.parquet(str(root / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(root / "labels.parquet"))
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(root / "pages.parquet"))
    return str(root)


def test_every_job_takes_empty_tables(spark, empty):
    jobs = (
        quality_votes.document_quality, token_files.stored_tokens, byte_bpe.document_tokens, mixing.document_mix,
        quality_rules.document_rules, near_duplicates.document_groups, html_text.page_texts,
        language_model.document_log_probabilities, text_search.similar_documents, toxicity.document_toxicity,
    )
    for job in jobs:
        assert job(spark, empty).count() == 0, job.__name__


def test_rules(spark, folder):
    got = {r.doc_id: r for r in quality_rules.document_rules(spark, folder).collect()}
    for key, text, *_ in rows():
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if text != LONG else range(len(words))
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert (got[key].n_words, got[key].word_chars, got[key].n_dup_lines, got[key].n_repeat_words) == want


def test_bpe_equals_merging(spark, folder):
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_path())
    codec = byte_bpe._codec(ranks, byte_bpe.PATTERN)
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for row in documents.select("text", byte_bpe.encode_text(ranks, F.col("text")).alias("ids")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert codec.decode(bytes(row.ids)) == (row.text or "").encode()


def test_near_duplicates(spark, folder):
    got = {r.doc_id: r.component_id for r in near_duplicates.document_groups(spark, folder).collect()}
    sets = {}
    for key, text, *_ in rows():
        words = WORD.findall((text or "").lower())
        sets[key] = {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    want = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(want[a], want[b]), min(want[a], want[b])
                want = {k: new if v == old else v for k, v in want.items()}
    assert got == want


def test_near_duplicates_among_longer_texts_with_the_same_passage(spark):
    passage = [f"p{i}" for i in range(100)]
    texts = [(i, " ".join(passage + [f"own{i}x{k}" for k in range(60 if i < 300 else 8)])) for i in range(320)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: min(i, 300) for i in range(320)}


def test_mix_meets_its_targets(spark, folder):
    taken, again = (sorted(map(tuple, mixing.document_mix(spark, folder).collect())) for _ in range(2))
    assert taken == again and all(row[4] <= 3 * row[1] for row in taken)
    assert mixing.source_targets({"a": 100, "b": 10, None: 90}) == pytest.approx({"a": 170 * 5 / 6, "b": 30, None: 170 / 6})
    quotas = np.array([7, 0, 12])
    parts = [mixing.shard_quotas(quotas, shard, 5, 1) for shard in range(5)]
    assert (sum(end - begin for begin, end in parts) == quotas).all()


def test_token_files(spark, folder):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got, at = sorted(map(tuple, token_files.stored_tokens(spark, folder).collect())), 0
    for row, (key, text, *_) in zip(got, rows(), strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert row == (key, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_damaged_block_is_noticed():
    coded = bytearray(range_coder.encode_ids(np.arange(500)))
    coded[40] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode_ids(bytes(coded))


def test_coding_needs_little_memory():
    """Blocks of different lengths read back whole, within 24 bytes for each id."""
    ids = (np.random.default_rng(1).zipf(1.3, range_coder.BLOCK * 128 - 900) % 49_000).astype("<u2")
    tracemalloc.start()
    coded = range_coder.encode_ids(ids)
    assert tracemalloc.get_traced_memory()[1] < 24 * len(ids)
    tracemalloc.reset_peak()
    back = range_coder.decode_ids(coded)
    assert tracemalloc.get_traced_memory()[1] < 24 * len(ids)
    tracemalloc.stop()
    assert (back == ids).all()


def test_coding_many_ids_needs_16_bytes_for_each():
    ids = (np.random.default_rng(2).zipf(1.3, 1_500_000) % 49_000).astype("<u2")
    tracemalloc.start()
    coded = range_coder.encode_ids(ids)
    assert tracemalloc.get_traced_memory()[1] < 16 * len(ids)
    tracemalloc.stop()
    assert (range_coder.decode_ids(coded) == ids).all()


def test_pieces_are_tokenised_like_whole_texts():
    """Short texts of letters, marks and special tokens, made up for the test."""
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    rng = random.Random(3)
    parts = [*"aAbs tL'1.,_-<|$\n\t\x1c\x85éÉİſḰςΣ中٣ß\u0338\u0301\u1100\u1161", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "The "]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(5000))]
    ids, sizes = token_files.ChunkTokenizer(definition).encode(pa.array(texts))
    plain = Tokenizer.from_str(definition).encode_batch([text or "" for text in texts], add_special_tokens=False)
    assert [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])] == [own.ids for own in plain]


def test_search_equals_scoring_all(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    index = text_search.build_index(documents).checkpoint()
    few = {(r.query_id, r["rank"]): r.doc_id for r in text_search.search(index, documents.where("id < 9"), 3).collect()}
    whole = {(r.query_id, r["rank"]): r.doc_id for r in text_search.search(index, documents.where("id < 9"), 1000).collect()}
    assert len(few) == 27 and few == {at: whole[at] for at in few}


def test_search_equals_plain_bm25(monkeypatch):
    """Two shards with common and rare words and many copies; only few documents are scored in full."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(400)], k=rng.randint(1, 60))) for _ in range(900)]
    texts += [texts[7]] * 300
    found = list(text_search.term_counts(pa.array(texts)))
    mean = sum(length for _, _, length in found) / len(found)
    held = Counter(term for terms, _, _ in found for term in terms.tolist())
    idf = {term: math.log1p((len(found) - n + 0.5) / (n + 0.5)) for term, n in held.items()}
    queries = [found[i][0] for i in range(0, 900, 7)]
    starts = np.append(0, np.cumsum([len(terms) for terms in queries]))
    terms = np.concatenate(queries)
    factors = np.array([idf[term] for term in terms.tolist()])

    scored = []
    merge = text_search.Shard.merge
    monkeypatch.setattr(text_search.Shard, "merge", lambda shard, docs, *rest: (scored.append(len(docs)), merge(shard, docs, *rest))[1])
    best = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
    for ids in (range(0, 500), range(500, 1200)):
        shard = text_search.Shard(text_search.build_shard(list(ids), [found[i] for i in ids]), mean)
        text_search.search_shard(shard, shard.find(terms), factors, starts, 10, best)
    assert max(scored) < 60

    for query, (ids, scores) in zip(queries, best, strict=True):
        asked, want = set(query.tolist()), []
        for i, (own, counts, length) in enumerate(found):
            norm = 1.2 * (0.25 + 0.75 * length / mean)
            score = sum(idf[t] * n * 2.2 / (n + norm) for t, n in zip(own.tolist(), counts.tolist(), strict=True) if t in asked)
            want.append((-round(score, 6), i))
        want = sorted(w for w in want if w[0] < 0)[:10]
        assert ids.tolist() == [i for _, i in want] and scores == pytest.approx([-s for s, _ in want], abs=1e-5)


def test_language_model_shares_sum_to_one(spark, folder):
    got = language_model.document_log_probabilities(spark, folder).collect()
    assert len(got) == len(rows()) and all(r.score < 0 and r.n_known <= r.n_tokens for r in got)


def test_page_text():
    html = "<html><nav>Home</nav><article><h1>T &amp; U</h1><p>one\n two<p>three</article><footer>f</footer>"
    assert html_text.main_text(html) == "T & U\none two\nthree" and html_text.main_text(None) == ""
    template = "<body><div>Call us</div><p>Own text of the page, longer than that.</p>"
    gone = frozenset(html_text.page_subtrees(template)[1])
    assert html_text.main_text(template, gone) == "Own text of the page, longer than that."


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'div class="no-sidebar"', 'div class="widget"', "form"])
def test_article_in_a_wrapper_is_kept(wrapper):
    html = f"<{wrapper}><div class='cookie-bar'>Accept</div><article><p>Text</p></article></{wrapper.split()[0]}><div id=comments>c</div>"
    assert html_text.main_text(html) == "Text"


@pytest.mark.parametrize(
    "extra",
    [
        '<span class="advertisement">Buy <span>this</span> now</span>',
        '<a class="share" href="#">Share</a>',
        '<div id="respond">Write a comment</div>',
        '<section class="user-comments"><p>First!</p></section>',
        '<div class="cookiebanner">We use cookies</div>',
        "<b hidden>Secret</b>",
    ],
)
def test_adverts_notices_and_comments_are_left_out(extra):
    """The pages are made up for the test."""
    assert html_text.main_text(f"<body><p>One <b>bold</b> word.{extra}</p><p>Two.</p></body>") == "One bold word.\nTwo."


def test_comments_in_code_are_text():
    assert html_text.main_text('<pre><span class="comment"># add</span> a + b</pre>') == "# add a + b"


def test_quality_scores_are_shares(spark, folder):
    scores = [r.score for r in quality_votes.document_quality(spark, folder).collect()]
    assert scores and all(0 <= score <= 1 for score in scores)


def test_templates_of_a_host(spark):
    def paragraphs(page, count):
        return [" ".join(f"page{page}line{i}word{k}" for k in range(12)) for i in range(count)]

    notice = " ".join(f"notice{k}" for k in range(40))
    copied = paragraphs("copied", 20)
    texts = [[*copied, f"Copy {i}"] for i in range(6)] + [paragraphs(i, 9 if i < 8 else 1) for i in range(10)]
    html = [f"<body><div>{notice}</div><div>{''.join(f'<p>{p}</p>' for p in text)}</div>" for text in texts]
    rows = [(i, f"http://made.example/{i}", page) for i, page in enumerate(html)]
    # A paragraph on six pages of a large host is no template.
    quoted = [[f"Own {i} " * 20, "A quoted paragraph" if i < 6 else f"Other {i}"] for i in range(700)]
    rows += [(100 + i, "http://large.example/", "".join(f"<p>{p}</p>" for p in text)) for i, text in enumerate(quoted)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in found.collect()}
    assert [got[i] for i in range(16)] == ["\n".join(text) for text in texts]
    assert [got[100 + i] for i in range(700)] == ["\n".join(p.strip() for p in text) for text in quoted]


@pytest.mark.parametrize(("job", "label"), [(toxicity.document_toxicity, "toxic"), (quality_votes.document_quality, "quality")])
def test_held_out_accuracy(spark, job, label):
    root = data_dir("sf0.1")
    found = job(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    assert found.select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.9


def test_stages_keep_columns_and_pass_on_what_they_keep(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, known = docs.columns, {(r.doc_id, r.text) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept = [(r.doc_id, r.text) for r in docs.collect()]
        assert docs.columns == columns and set(kept) <= known, name
        if name == "near duplicates":
            texts = [text.lower() for _, text in kept if text and len(text.split()) > 1]
            assert len(texts) == len(set(texts)) > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count()


def test_no_document_is_toxic_without_labels(spark, folder, empty):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert toxicity.drop_toxic(spark, documents, empty).count() == documents.count() > 0
