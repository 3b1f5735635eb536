"""Words of whole Arrow text columns as numpy arrays.

Python stages of this package read texts in Arrow batches and work on the
bytes of many texts at once. A word is a run of bytes of a given class, so
UTF-8 needs no decoding: every byte of a non-ASCII character is at least 0x80.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes and rows handled at once; a single longer text is still taken whole.
BLOCK_BYTES, BLOCK_ROWS = 1 << 20, 4096

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words as anything between white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Words of letters and digits; every non-ASCII character counts as a letter.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Words(NamedTuple):
    """Words of a block of texts; those of text i are first[i] to first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def blocks(batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece stay near ``block_bytes``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        if not len(sizes):
            continue
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // block_bytes) | np.diff(np.arange(len(sizes)) // BLOCK_ROWS)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after another, and where each text starts and ends. Null is empty."""
    column = pc.fill_null(pc.cast(column, pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, kind: np.ndarray, lower: bool = False) -> Words:
    """All words of a text column; ``kind`` says which bytes belong to words."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    edge = np.zeros(len(data) + 1, bool)  # where a text begins, a word may begin too
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge
    starts = np.flatnonzero(inside & ~before)
    after = inside & ~edge
    ends = np.flatnonzero(inside[:-1] & ~after[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(words.data) + 1,), "<u8", padded, strides=(1,))
    size = words.ends - words.starts
    out = mix(size.astype(np.uint64) + np.uint64(1))
    todo, at = np.arange(len(size)), 0
    while len(todo):
        left = np.minimum(size[todo] - at, 8).astype(np.uint64)
        part = eights[words.starts[todo] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left))
        out[todo] = mix(out[todo] ^ part)
        at += 8
        todo = todo[size[todo] > at]
    return out


def windows(values: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of each text, and how many each text has.

    A text of fewer words, but not none, gives one hash of all its words.
    """
    counts = np.diff(first)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(made)[:-1]]), made) + np.arange(made.sum())
    take = np.repeat(np.minimum(counts, width), made)
    out = take.astype(np.uint64)
    padded = np.concatenate([values, np.zeros(width, np.uint64)])
    for k in range(width):
        more = out * np.uint64(0x9E3779B97F4A7C15) + padded[starts + k]
        out = more ^ (more >> np.uint64(31)) if k < 1 or (take > k).all() else np.where(take > k, more ^ (more >> np.uint64(31)), out)
    return mix(out), made


def distinct_in_row(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in order, told apart by 52 of their bits, and how many there are.

    The row number (of at most BLOCK_ROWS) fills the other 12 bits, so that one sort serves the block.
    """
    keys = (np.repeat(np.arange(len(counts), dtype=np.uint64), counts) << np.uint64(52)) | (values >> np.uint64(12))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys, np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=len(counts))
