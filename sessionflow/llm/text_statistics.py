"""Counts over the words and lines of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sessionflow.llm import words as W
from sessionflow.llm.annotate import struct_array

STATISTICS = "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint>"

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[*b"#*$%&|<>"]] = True

#: Bytes that begin a character.
_CHARACTER = np.ones(256, bool)
_CHARACTER[0x80:0xC0] = False


def sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    full = [x for x in lines if x.strip(b" \t\n\x0b\x0c\r")]
    return len(full) - len(set(full))


def covered(begins: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a stretch that begins at ``begins``."""
    edges = np.bincount(begins, minlength=size + 1)[: size + 1] - np.bincount(begins + lengths, minlength=size + 1)[: size + 1]
    return np.cumsum(edges)[:size] > 0


def text_statistics(text: pa.Array) -> pa.Array:
    """``STATISTICS`` of each text; null counts as empty."""
    words = W.split_words(text, W.SPACED)
    windows, made = W.windows(W.word_hashes(words), words.first, 3)
    keys = (np.repeat(np.arange(len(made), dtype=np.uint64), made) << np.uint64(52)) | (windows >> np.uint64(12))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.flatnonzero(np.isin(keys, twice)) if len(twice) else np.zeros(0, np.int64)
    before = words.first[:-1] - (np.cumsum(made) - made)
    begins = repeated + np.repeat(before, made)[repeated]
    in_repeats = covered(begins, 3, len(words.starts))
    inside = W.SPACED[words.data]
    data = words.data.tobytes()
    return struct_array(
        n_words=words.counts.astype(np.int64),
        word_chars=sums(inside & _CHARACTER[words.data], words.offsets),
        n_symbols=sums(SYMBOLS[words.data], words.offsets),
        n_dup_lines=np.array([repeated_lines(data[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:])], np.int64),
        n_repeat_words=sums(in_repeats, words.first),
    )
