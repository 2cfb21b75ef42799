"""Token ids of a corpus as compressed files, in the order of the document ids.

Documents are sorted into ranges of ids; each task tokenises its range and
writes groups of documents, whose ids go through the range coder. A group
keeps its document ids and lengths beside the coded blocks, so readers find any
document without decoding what lies before its group.
"""

from __future__ import annotations

import functools
import os
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm.range_coder import FRAME, decode_ids, encode_ids
from tributary.session import scratch_path, ship_package
from tributary.sources.tables import table_path

END_OF_TEXT = 1
#: Distinct pieces of text whose ids a Python worker remembers, and the longest one worth it.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 48
#: Bytes of text that are tokenised at once, if no single text is longer.
TEXT_BYTES = 8 << 20
GROUP_IDS = FRAME
FILE = "range int, number int, ids binary, lengths binary, n_tokens long, coded binary"


class ChunkTokenizer:
    """Ids of texts, tokenised piece by piece between ASCII white space and punctuation.

    This holds for tokenizers that drop white space and never join characters
    across it. Case and punctuation are only used where the tokenizer ignores
    the one and splits at the other.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.aside: dict[str, bytes] = {}
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.caseless = normal is not None and normal.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        # An apostrophe may belong to the letters behind it.
        marks = [mark for mark in string.punctuation if mark != "'" and split and all(len(split.pre_tokenize_str(c + mark + c)) == 3 for c in "a1")]
        self.marks = "[" + "".join("\\" + mark for mark in marks) + "]" if marks else None
        self.letters, self.spelled_ids = _Letters(self.tokenizer), self.tokenizer.model.tokenize
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row as 16-bit integers, and how many each text has."""
        texts = pc.fill_null(texts, "")
        lower = pc.ascii_lower(texts) if self.caseless else texts
        words = pc.ascii_split_whitespace(lower)
        each = words.flatten().dictionary_encode()
        ids, sizes = self._words(each.dictionary)
        ids, sizes = _picked(ids, sizes, each.indices.to_numpy(), words.value_lengths().to_numpy())
        # Names of special tokens count as written, so texts that may hold one are tokenised as they are.
        special = np.zeros(len(texts), bool)
        for name in self.added:
            special |= pc.match_substring(lower, name.lower() if self.caseless else name).to_numpy(zero_copy_only=False)
        if special.any():
            runs = np.split(ids, np.cumsum(sizes)[:-1])
            for at in np.flatnonzero(special):
                runs[at] = np.array(self.tokenizer.encode(texts[at].as_py(), add_special_tokens=False).ids, "<u2")
            ids, sizes = np.concatenate(runs), np.array([len(run) for run in runs])
        return ids, sizes

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different words in a row, and how many each has."""
        if self.marks:
            for pattern in (f"([a-zA-Z0-9])({self.marks})", f"({self.marks})([a-zA-Z0-9])"):
                words = pc.replace_substring_regex(words, pattern, r"\1 \2")
        pieces = pc.split_pattern(words, " ")
        each = pieces.flatten().dictionary_encode()
        coded = self._pieces(each.dictionary.to_pylist())
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 2
        return _picked(np.frombuffer(b"".join(coded), "<u2"), sizes, each.indices.to_numpy(), pieces.value_lengths().to_numpy())

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of different pieces, most of them remembered from earlier texts."""
        coded = list(map(self.known.get, pieces))
        new, odd = {}, []
        for piece in [piece for piece, ids in zip(pieces, coded, strict=True) if ids is None]:
            if (ids := self.aside.get(piece)) is None:
                spelled = piece.translate(self.letters)
                if " " in spelled:
                    odd.append(piece)
                    continue
                ids = array("H", [token.id for token in self.spelled_ids(spelled)]).tobytes()
            new[piece] = ids
        for begin in range(0, len(odd), 4096):
            some = odd[begin : begin + 4096]
            for piece, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                new[piece] = array("H", found.ids).tobytes()
        coded = [new[piece] if ids is None else ids for piece, ids in zip(pieces, coded, strict=True)]
        if len(self.known) >= REMEMBERED:
            self.aside, self.known = self.known, {}
        self.known.update((piece, ids) for piece, ids in new.items() if len(piece) <= LONGEST_REMEMBERED)
        return coded


class _Letters(dict):
    """How a tokenizer spells letters for its model, for ``str.translate``; a space for all that needs the whole tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.normal, self.split = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        letter, spelled = chr(code), " "
        # Parts of Hangul syllables and some letters of rare scripts join with those before.
        if letter.isalpha() and code < 0x10000 and not 0x1100 <= code < 0x1200 and self.split:
            if self.normal is None or self.normal.normalize_str(letter) == letter:
                found = [part for part, _ in self.split.pre_tokenize_str(f"a{letter}a")]
                if len(found) == 1 and found[0][0] == found[0][-1] == "a":
                    spelled = found[0][1:-1]
        self[code] = spelled
        return spelled


def _picked(ids: np.ndarray, sizes: np.ndarray, picks: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From runs of ids, those that lists of some lengths pick, in a row, and how many each list gets."""
    begins, own = (np.cumsum(sizes) - sizes)[picks], sizes[picks]
    ends = np.cumsum(own)
    places = np.repeat(begins - ends + own, own) + np.arange(own.sum())
    return ids[places], np.diff(np.append(0, ends)[np.append(0, np.cumsum(lengths))])


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> ChunkTokenizer:
    """One tokenizer for all tasks of a Python worker, with what it remembers."""
    return ChunkTokenizer(definition)


def write_token_files(documents: DataFrame, definition: str, path: str, end_id: int = END_OF_TEXT) -> None:
    """Tokenise ``documents`` (id, text) and write them to ``path`` in ascending order of id.

    Every document ends with ``end_id``; a null text has only that. Ids must be
    below 65,536. Rows without an id are left out.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        place, number, names, runs, lengths, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def group() -> pa.RecordBatch:
            ids = np.concatenate(runs)
            row = {
                "range": place,
                "number": number,
                "ids": np.concatenate(names).tobytes(),
                "lengths": np.concatenate(lengths).tobytes(),
                "n_tokens": len(ids),
                "coded": encode_ids(ids),
            }
            return pa.RecordBatch.from_pylist([row], _FILE_SCHEMA)

        for batch in batches:
            step = max(1, len(batch) * TEXT_BYTES // max(batch.nbytes, 1))
            for begin in range(0, len(batch), step):
                part = batch.slice(begin, step)
                ids, sizes = tokenizer.encode(part.column("text"))
                if size and size + len(ids) + len(part) > GROUP_IDS:
                    yield group()
                    number, names, runs, lengths, size = number + 1, [], [], [], 0
                names.append(part.column("id").to_numpy())
                runs.append(np.insert(ids, np.cumsum(sizes), end_id))
                lengths.append(sizes + 1)
                size += len(runs[-1])
        if names:
            yield group()

    ordered = documents.where("id IS NOT NULL").select(F.col("id").cast("long"), "text")
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(write, FILE).write.option("compression", "none").parquet(path)


_FILE_SCHEMA = pa.schema(
    [("range", pa.int32()), ("number", pa.int32()), ("ids", pa.binary()), ("lengths", pa.binary()), ("n_tokens", pa.int64()), ("coded", pa.binary())]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: id, start (how many ids lie before the document) and its ids as 32-bit integers."""
    files = spark.read.parquet(path)
    sizes = files.groupBy("range").agg(F.sum("n_tokens")).collect()
    before, base = 0, []
    for place, size in sorted(map(tuple, sizes)):
        base.append((place, before))
        before += size
    earlier = Window.partitionBy("range").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("range", "number", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("inside")).join(
        F.broadcast(spark.createDataFrame(base, "range int, base long")), "range"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                (row,) = batch.slice(at, 1).to_pylist()
                ids, lengths = decode_ids(row["coded"]).astype("<u4"), np.frombuffer(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.record_batch(
                    {
                        "id": pa.array(np.frombuffer(row["ids"], np.int64)),
                        "start": pa.array(row["start"] + ends - lengths),
                        "tokens": pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, lengths, strict=True)], pa.binary()),
                    }
                )

    return (
        files.join(starts, ["range", "number"])
        .select("ids", "lengths", "coded", (F.col("base") + F.col("inside")).alias("start"))
        .mapInArrow(read, "id long, start long, tokens binary")
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and say where each document lies and what its checksum is."""
    ship_package(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = scratch_path(spark, "token-files")
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    write_token_files(documents.select(F.col("doc_id").alias("id"), "text"), definition, path)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )
