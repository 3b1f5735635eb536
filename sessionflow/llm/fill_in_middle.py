"""Rearrange texts so that a model learns to fill in their middle, and put them back.

A text is cut at two of its units (runs of letters, and single other characters)
into prefix, middle and suffix. The middle moves to the end, and a mark goes
before each part. Nothing holds a whole text: it is handed on in pieces of some
thousand units, keyed by the document and the place in the output. Spark brings
a document's pieces together and sorts them; they are then read in order. To
restore the text, the pieces stay where they are and are sorted once more, by
the place that the marks give them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import words as W
from sessionflow.llm.staging import addressed
from sessionflow.sources.tables import load_table

#: What stands before each part of a rearranged text. A text that holds one of these stays as it is.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: In percent: texts left as they are, and, of the others, those whose suffix comes first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

#: Units in a piece.
PIECE_UNITS = 16384

#: Columns that say which text a piece is from.
TEXT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, row_file long, row_at long"
PIECES = TEXT + ", position long, piece binary"
RESTORED = TEXT + ", part int, position long, output_sha256 string, piece binary"
DIGESTS = TEXT + ", output_sha256 string, restored_sha256 string"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_CHARACTER = np.ones(256, bool)  # bytes that begin a character
_CHARACTER[0x80:0xC0] = False


def record_batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of a few megabytes; their last value counts towards the size."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))])
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size >= W.BLOCK_BYTES or len(held) >= W.BLOCK_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), fields)], schema=fields)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), fields)], schema=fields)


def by_text(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """The columns ``TEXT`` of each text and, one at a time, the other columns of its pieces."""
    width = len(TEXT.split(", "))
    rows = (row for block in W.blocks(batches, "piece") for row in zip(*(c.to_pylist() for c in block.columns)))
    for text, pieces in groupby(rows, lambda row: row[:width]):
        yield text, (piece[width:] for piece in pieces)


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units begin in the bytes of a block of texts."""
    letter = _LETTER[data]
    goes_on = np.concatenate([[False], letter[:-1]]) & letter
    goes_on[offsets[offsets < len(data)]] = False
    return np.flatnonzero(_CHARACTER[data] & ~goes_on)


def text_pieces(block: pa.RecordBatch, plain_percent: int, suffix_first_percent: int) -> Iterator[tuple]:
    """``PIECES`` of every text of a block with ``draws``, four random numbers a text."""
    data, offsets = W.text_bytes(block.column("text"))
    starts = unit_starts(data, offsets)
    first = np.searchsorted(starts, offsets)
    characters = np.concatenate([[0], np.cumsum(_CHARACTER[data])])
    starts = np.append(starts, len(data))
    marked = pc.fill_null(pc.match_substring_regex(block.column("text"), "<[PSM]>"), False).to_pylist()
    ids, files, places = (block.column(c).to_pylist() for c in ("doc_id", "row_file", "row_at"))
    for i, draws in enumerate(block.column("draws").to_pylist()):
        begin, end, unit, n = int(offsets[i]), int(offsets[i + 1]), int(first[i]), int(first[i + 1] - first[i])
        one, two = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
        prefix, middle, suffix = (0, one), (one, two), (two, n)
        if not n or marked[i] or draws[2] % 100 >= 100 - plain_percent:
            form, counts, parts = "plain", (None, None), [(b"", (0, n))]
        else:
            a, b = (int(starts[unit + cut]) if cut < n else end for cut in (one, two))
            counts = int(characters[a] - characters[begin]), int(characters[b] - characters[a])
            form = "spm" if draws[3] % 100 < suffix_first_percent else "psm"
            parts = [(PREFIX, prefix), (SUFFIX, suffix)][:: -1 if form == "spm" else 1] + [(MIDDLE, middle)]
        position = 0
        for mark, (low, high) in parts:
            for at in range(low, max(high, low + 1), PIECE_UNITS):
                stop = min(at + PIECE_UNITS, high)
                a, b = (int(starts[unit + cut]) if cut < n else end for cut in (at, stop))
                piece = (mark if at == low else b"") + data[a:b].tobytes()
                yield ids[i], n, form, *counts, files[i], places[i], position, piece
                position += len(piece)


def fill_in_middle(docs: DataFrame, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = 1) -> DataFrame:
    """The rearranged text of every row of ``docs`` (doc_id, text), in ``PIECES``.

    A row's pieces lie together, ordered by their ``position``, the bytes of the
    output before them. ``row_file`` and ``row_at`` tell rows apart. ``n`` counts
    a text's units and ``form`` is ``plain``, ``psm`` or ``spm``, by the order of
    its parts. Both depend on ``seed`` and ``doc_id`` alone, so equal rows come
    out alike. A null or empty text is plain and has one empty piece. Other
    columns are ignored, and an empty table gives no pieces.
    """
    docs, file, at = addressed(docs)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)])
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", F.col(file).alias("row_file"), F.col(at).alias("row_at"), draws.alias("draws"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in W.blocks(batches, "text"):
            yield from record_batches(text_pieces(block, plain_percent, suffix_first_percent), PIECES)

    return texts.mapInArrow(run, PIECES).repartition("row_file", "row_at").sortWithinPartitions("row_file", "row_at", "position")


def restore(pieces: DataFrame) -> DataFrame:
    """The original texts from what ``fill_in_middle`` returned, in ``RESTORED``.

    A row's pieces lie together and in the order of the original text. Its last
    piece is empty and brings the SHA-256 of the rearranged text.
    """
    parts = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for text, found in by_text(batches):
            digest, part = hashlib.sha256(), 0
            for position, piece in found:
                digest.update(piece)
                if text[2] != "plain" and piece[:3] in parts:
                    part, piece = parts[piece[:3]], piece[3:]
                yield *text, part, position, None, piece
            yield *text, len(parts), 0, digest.hexdigest(), b""

    restored = pieces.mapInArrow(lambda batches: record_batches(put_back(batches), RESTORED), RESTORED)
    return restored.sortWithinPartitions("row_file", "row_at", "part", "position")


def digests(restored: DataFrame) -> DataFrame:
    """One row for each text that ``restore`` returned, with the SHA-256 of its rearranged and of its restored form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for text, found in by_text(batches):
            digest = hashlib.sha256()
            for _, _, output, piece in found:
                digest.update(piece)
            yield *text, output, digest.hexdigest()

    return restored.mapInArrow(lambda batches: record_batches(run(batches), DIGESTS), DIGESTS)


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every text of the documents table is rearranged, with digests of the result and of the text put back from it."""
    found = digests(restore(fill_in_middle(load_table(spark, data_dir, "documents"))))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
