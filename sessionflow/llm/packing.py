"""Pack tokenized documents, in order, into training sequences of bounded length.

Where one sequence ends and the next begins is chosen by dynamic programming.
A cut may fall at the end of a document for free, at the end of a sentence for
a small cost, and elsewhere for a larger one; each token of padding costs one.
The best predecessor of a cut lies at most one sequence back, so a queue of
candidates in order of cost finds it in constant time.

Each task packs the rows that it reads, a few megabytes at a time, and carries
the open end on. No data is exchanged.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import words as W
from sessionflow.sources.tables import load_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2

#: What a cut costs, in tokens of padding: after a sentence, and elsewhere.
SENTENCE_CUT, OTHER_CUT = 16, 128

#: Within a document a cut is possible at least every so many tokens.
GRID = 512

#: Distinct words whose tokens a worker remembers.
CACHE_WORDS = 1 << 20

#: Words given to the tokenizer at once; what it returns for each takes far more memory than the ids.
TOKENIZED_WORDS = 4096

#: Text bytes between two choices of cuts.
STRETCH_BYTES = 4 << 20

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordEncoder:
    """Token ids of many texts for a tokenizer that never joins words across white space.

    Each distinct word is tokenized once and remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        """Start with no known words: their hashes in order, and where the ids of each lie."""
        self.names, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def learn(self, names: np.ndarray, texts: list[str]) -> None:
        """Tokenize words with the hashes ``names``, in order and none of them known."""
        sizes, ids = np.zeros(len(texts), np.int32), [self.ids]
        for a in range(0, len(texts), TOKENIZED_WORDS):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts[a : a + TOKENIZED_WORDS], add_special_tokens=False)]
            sizes[a : a + len(encoded)] = list(map(len, encoded))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        at = np.searchsorted(self.names, names)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes, self.names = np.insert(self.sizes, at, sizes), np.insert(self.names, at, names)
        self.ids = np.concatenate(ids)

    def __call__(self, words: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many each word has."""
        names, where, which = np.unique(W.word_hashes(words), return_index=True, return_inverse=True)
        if len(self.names) > CACHE_WORDS:
            self.forget()
        at = np.searchsorted(self.names, names)
        new = at == len(self.names)
        new[~new] = self.names[at[~new]] != names[~new]
        data = words.data.tobytes()
        self.learn(names[new], [data[words.starts[w] : words.ends[w]].decode("utf-8", "replace") for w in where[new]])
        at = np.searchsorted(self.names, names)[which]
        counts = self.sizes[at].astype(np.int64)
        return self.ids[np.repeat(self.begins[at] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())], counts


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share."""
    return WordEncoder(path)


def choose_cuts(places: np.ndarray, costs: np.ndarray, size: int, end: int) -> list[int]:
    """The cheapest cuts of a stretch that begins at 0, up to one within the last ``size`` of its ``end`` tokens.

    ``places`` are the possible cuts in ascending order, at most ``size`` apart.
    """
    places, costs = [0, *places.tolist()], [0, *costs.tolist()]
    total, back = [0] * len(places), [0] * len(places)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # cost plus place, ascending; index
    for j in range(1, len(places)):
        here = places[j]
        while places[queue[0][1]] < here - size:
            queue.popleft()
        best, back[j] = queue[0]
        total[j] = best + size - here + costs[j]
        key = total[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    last = min((j for j in range(len(places)) if places[j] > end - size), key=lambda j: (total[j], -j), default=0)
    cuts = []
    while last:
        cuts.append(places[last])
        last = back[last]
    return cuts[::-1]


def tail_cuts(end: int, size: int) -> list[int]:
    """Cuts for what is left at the very end: sequences of a power of two need no padding."""
    cuts, at = [], 0
    while at < end:
        at += end - at if size - OTHER_CUT <= end - at <= size else 1 << min((end - at).bit_length(), size.bit_length()) - 1
        cuts.append(at)
    return cuts


class Packer:
    """The open end of the packed stream: tokens, possible cuts and documents not yet handed out."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.ids = np.zeros(0, np.uint32)
        self.places, self.costs = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.docs: list = []
        self.begins, self.tokens = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, doc_ids: list, words: W.Words, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append documents, each with the id that ends it."""
        ends = np.cumsum(counts)
        doc_ends = np.concatenate([[0], ends])[words.first[1:]]
        stops = doc_ends + np.arange(1, len(doc_ids) + 1)
        tokens = np.diff(stops, prepend=0)
        begins = stops - tokens
        sentence = np.isin(words.data[words.ends - 1], np.frombuffer(b".!?", np.uint8)) if len(words.ends) else np.zeros(0, bool)
        after = (ends + words.row)[sentence]
        step = min(GRID, self.size)
        rows = np.repeat(np.arange(len(tokens)), (tokens - 1) // step)
        grid = begins[rows] + step * (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1)
        places = np.concatenate([stops, after, grid])
        costs = np.repeat([0, SENTENCE_CUT, OTHER_CUT], [len(stops), len(after), len(grid)])
        order = np.lexsort((costs, places))
        order = order[np.diff(places[order], prepend=0) > 0]
        held = len(self.ids)
        self.ids = np.concatenate([self.ids, np.insert(ids, doc_ends, END_OF_DOCUMENT)])
        self.places = np.concatenate([self.places, places[order] + held])
        self.costs = np.concatenate([self.costs, costs[order]])
        self.docs += doc_ids
        self.begins = np.concatenate([self.begins, begins + held])
        self.tokens = np.concatenate([self.tokens, tokens])

    def take(self, final: bool = False) -> pa.RecordBatch:
        """The pieces of all finished sequences; at the end, of the rest too."""
        cuts = tail_cuts(len(self.ids), self.size) if final else choose_cuts(self.places, self.costs, self.size, len(self.ids))
        end = cuts[-1] if cuts else 0
        heads = np.array([0, *cuts[:-1]] if cuts else [], np.int64)
        edges = np.unique(np.concatenate([heads, self.begins[(self.begins > 0) & (self.begins < end)]]))
        stops = np.append(edges[1:], end)[: len(edges)]
        doc = np.searchsorted(self.begins, edges, side="right") - 1
        sequence = np.searchsorted(heads, edges, side="right") - 1
        data = self.ids.astype("<u4")
        out = pa.RecordBatch.from_arrays(
            [
                pa.array([self.docs[i] for i in doc], pa.int64()),
                pa.array(edges - self.begins[doc]),
                pa.array(stops - edges),
                pa.array([data[a:b].tobytes() for a, b in zip(edges, stops)], pa.binary()),
                pa.array(self.tokens[doc]),
                pa.array(sequence + self.next_id),
                pa.array(edges - heads[sequence]),
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        self.next_id += len(heads)
        done = int(np.searchsorted(self.begins + self.tokens, end, side="right"))
        self.ids, self.docs = self.ids[end:], self.docs[done:]
        self.begins, self.tokens = self.begins[done:] - end, self.tokens[done:]
        left = self.places > end
        self.places, self.costs = self.places[left] - end, self.costs[left]
        return out


def pack_batches(batches: Iterable[pa.RecordBatch], encode: WordEncoder, packer: Packer) -> Iterator[pa.RecordBatch]:
    """The pieces of all documents (doc_id, text). Words are encoded in small blocks, to hold little memory at once."""
    for stretch in W.blocks(batches, "text", STRETCH_BYTES):
        for block in W.blocks([stretch], "text"):
            words = W.split_words(block.column("text"), W.SPACED)
            packer.add(block.column("doc_id").to_pylist(), words, *encode(words))
        yield packer.take()
    yield packer.take(final=True)


def pack(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the documents (doc_id, text), in the order they are stored, into sequences of ``sequence_tokens`` or fewer.

    Returns one row for each piece of a document in a sequence: ``PIECES``,
    with the token ids as little-endian 32-bit numbers. Every document ends
    with the id 2, so a null or empty text gives one piece of one token. Equal
    rows are packed each. A task's last sequences have the length of a power of
    two. Other columns are ignored, and an empty table gives no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(sequence_tokens, TaskContext.get().partitionId() << 33)
        return pack_batches(batches, word_encoder(tokenizer_path), packer)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every token of the documents table lies; the tokenizer is that of ``TOKENIZER_DIR`` unless given."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(load_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
