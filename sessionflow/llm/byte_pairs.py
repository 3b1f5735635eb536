"""Byte-level BPE: texts to token ids and back, by the ranks of a tokenizer's vocabulary.

A pattern splits a text into pieces, and each piece starts as single bytes. The
neighbouring pair with the lowest rank is joined, the leftmost among equals,
until no pair has a rank. A segment tree over the piece's bytes has that pair at
its root; a join changes the ranks of at most three places, each in as many
steps as the tree is high. So a piece of n bytes takes n log n steps, also where
a text is one long piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import words as W
from sessionflow.sources.tables import load_table

#: How a text is split into pieces: English endings, words, numbers and signs with a blank before them, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces that a worker remembers, and the longest of them in characters. Others are joined anew each time.
KNOWN_PIECES, KNOWN_LENGTH = 1 << 19, 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by their bytes, from lines of base64 text and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def join_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece.

    A pair belongs to the place of its first byte. A leaf of the tree holds the
    rank of its pair and its place in one number, so that the least of all is
    the lowest rank, leftmost.
    """
    size = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    width = 1 << (size - 1).bit_length()
    none = len(ranks) * width + width << 1
    tree = [none] * (2 * width)
    ends = list(range(1, size + 1))  # where the token that begins at a place ends
    begins = list(range(-1, size))  # where the token before the one at a place begins

    def pair(at: int) -> int:
        end = ends[at]
        rank = ranks.get(piece[at : ends[end]]) if end < size else None
        return none if rank is None else rank * width + at

    def put(at: int, value: int) -> None:
        at += width
        tree[at] = value
        while at > 1:
            if tree[at ^ 1] < value:
                value = tree[at ^ 1]
            at >>= 1
            if tree[at] == value:
                return
            tree[at] = value

    tree[width : width + size - 1] = map(pair, range(size - 1))
    low = width
    while low > 1:
        tree[low // 2 : low] = map(min, tree[low : 2 * low : 2], tree[low + 1 : 2 * low : 2])
        low //= 2
    while tree[1] != none:
        at = tree[1] % width
        gone = ends[at]
        ends[at] = end = ends[gone]
        if end < size:
            begins[end] = at
        put(gone, none)
        put(at, pair(at))
        if at:
            put(begins[at], pair(begins[at]))
    out, at = [], 0
    while at < size:
        out.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return out


class PieceEncoder(dict):
    """The ids of pieces as little-endian 32-bit numbers; each usual piece is worked out once."""

    def __init__(self, path: str):
        import regex

        self.ranks, self.split = read_ranks(path), regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(join_pairs(piece.encode("utf-8"), self.ranks), "<u4").tobytes()
        if len(piece) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text or "")))


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder that all tasks of a Python worker share."""
    return PieceEncoder(path)


@lru_cache(maxsize=1)
def token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` of every row of ``docs`` (doc_id, text) and the ``ids`` of its text, as little-endian 32-bit numbers.

    A null or empty text has no ids. Special tokens don't exist: their names are
    ordinary text. Equal rows give equal ids, other columns are ignored, and an
    empty table gives an empty one. ``ranks_path`` is read where the tasks run.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_encoder(ranks_path)
        for block in W.blocks(batches, "text"):
            ids = pa.array([known.encode(text.as_py()) for text in block.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), ids], names=["doc_id", "ids"])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for, in ``decoded``.

    Ids cut from a longer list may end within a character, so these are bytes,
    not text. An id that the vocabulary lacks is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_bytes(ranks_path)
        for block in W.blocks(batches, "ids"):
            texts = [b"".join(map(known.__getitem__, np.frombuffer(ids.as_buffer(), "<u4").tolist())) for ids in block.column("ids")]
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    kept = encoded.select("doc_id", "ids")
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of the ids of every text of the documents table, and of what they decode to; the vocabulary is that of ``TOKENIZER_DIR`` unless given."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = decode(encode(load_table(spark, data_dir, "documents"), path), path)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
