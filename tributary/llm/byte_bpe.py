"""Byte-level BPE in linear time.

Merging the lowest-ranked pair again and again takes time that grows with the
square of a long piece. Here an Aho-Corasick automaton finds the longest token
at every byte of a piece, and the encoder takes the longest one that may follow
the token before it, stepping back where the rest cannot be reached. Two tokens
may stand side by side exactly if merging their joined bytes gives the two back;
that answer is remembered per pair. The result is the one that merging gives.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import ship_package
from tributary.sources.tables import table_path

#: Splits a text into the pieces that are encoded on their own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces and token pairs that a Python worker remembers, and the longest piece worth it.
REMEMBERED_PIECES = 250_000
REMEMBERED_PAIRS = 1_000_000
LONGEST_REMEMBERED = 48


class ByteBpe:
    """Encodes and decodes with the merge ranks of a vocabulary file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks = ranks
        self.pieces = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.shorter: dict[int, int] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known = _Pieces(self)

    def merged(self, piece: bytes) -> list[bytes]:
        """Merge pairs by rank until none is left; meant for short byte strings."""
        rank, none = self.ranks.get, len(self.ranks)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            found = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best == none:
                break
            at = found.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens ends in these two tokens."""
        known = self.pairs.get((left, right))
        if known is None:
            a, b = self.tokens[left], self.tokens[right]
            known = self.merged(a + b) == [a, b]
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def next_shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of this one, or -1."""
        text, ranks = self.tokens[token], self.ranks
        found = next((ranks[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in ranks), -1)
        self.shorter[token] = found
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        size, lengths, pairs, shorter = len(piece), self.lengths, self.pairs, self.shorter
        longest = [0] * size
        for end, (back, token) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - back] = token
        open_ends = bytearray(b"\1") * (size + 1)
        out: list[int] = []
        at, token, last = 0, longest[0], -1
        while at < size:
            end = at + lengths[token]
            if open_ends[end]:
                fits = last < 0 or pairs.get((last, token))
                if fits is None:
                    fits = self.compatible(last, token)
                if fits:
                    out.append(token)
                    last, at = token, end
                    if at < size:
                        token = longest[at]
                    continue
            smaller = shorter.get(token)
            if smaller is None:
                smaller = self.next_shorter(token)
            if smaller < 0:
                # Nothing that may stand here leads on, so no token may end here.
                open_ends[at] = 0
                token = out.pop()
                at -= lengths[token]
                last = out[-1] if out else -1
            else:
                token = smaller
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.known.__getitem__, self.pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Pieces(dict):
    """Encoded pieces by their text; encodes what it does not have.

    When full, it sets its entries aside and takes back those that are asked
    for again, so frequent pieces stay.
    """

    def __init__(self, codec: ByteBpe) -> None:
        self.codec = codec
        self.aside: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.aside.get(piece)
        if ids is None:
            found = self.codec.encode_piece(piece.encode())
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.aside = dict(self)
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _codec(ranks_file: bytes, pattern: str) -> ByteBpe:
    """One codec per Python worker, kept between tasks."""
    lines = (line.split() for line in ranks_file.splitlines())
    return ByteBpe({base64.b64decode(line[0]): int(line[1]) for line in lines if line}, pattern)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_text(ranks_file: bytes, text: Column, pattern: str = PATTERN) -> Column:
    """The ids of each text, packed as little-endian unsigned 32-bit integers; none for a null."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks_file, pattern)
        return pa.array((codec.encode(text.as_py() or "") for text in texts), pa.binary())

    return encode(text)


def decode_ids(ranks_file: bytes, ids: Column, pattern: str = PATTERN) -> Column:
    """The bytes that packed ids stand for."""

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        codec = _codec(ranks_file, pattern)
        return pa.array((codec.decode(ids.as_py() or b"") for ids in packed), pa.binary())

    return decode(ids)


def ranks_path(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizer files, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document: its number of ids and digests of the ids and of the decoded bytes."""
    ship_package(spark)
    ranks = read_ranks(ranks_path())
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    ids = documents.select("doc_id", encode_text(ranks, F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(ranks, F.col("ids")), 256).alias("decoded_sha256"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's ids, with its number of them; the texts themselves are not carried on."""
    ship_package(spark)
    ids = docs.select("doc_id", "source", encode_text(read_ranks(ranks_path()), F.col("text")).alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
