"""Find benchmark passages in documents with suffix arrays.

The documents' words are cut into blocks that fit in memory, and each block
gets a suffix array of its own. The words of the benchmark are few, so the
array needs only the suffixes whose first words all occur there: no other can
match. Every suffix of every benchmark item is then looked up by binary
search, and matches that continue one another are joined to the longest ones.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm import words as W
from sessionflow.llm.annotate import annotate, struct_array
from sessionflow.llm.staging import free_name
from sessionflow.llm.text_statistics import covered, sums
from sessionflow.sources.published import children
from sessionflow.sources.tables import fresh_path, load_table

#: Words that must match in a row; a shorter item must match as a whole.
WINDOW = 13

#: A document is contaminated when this share of its words, in percent, is benchmark text.
PERCENT = 5

#: Benchmark text held by a task at once. A larger benchmark is searched in several passes.
BENCHMARK_BYTES = 16 << 20

OVERLAP = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, longest: bigint, longest_item: string, "
    "longest_at: bigint, hit_from: array<bigint>, hit_to: array<bigint>>"
)


def suffix_array(values: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` values that follow each, by prefix doubling."""
    rank = np.zeros(len(values) + 1, np.int64)
    rank[:-1] = np.unique(values, return_inverse=True)[1] + 1
    length = 1
    while length < depth:
        ahead = np.zeros_like(rank)
        ahead[: max(len(rank) - length, 0)] = rank[length:]
        rank = np.unique(rank * (len(values) + 2) + ahead, return_inverse=True)[1]
        length *= 2
    return starts[np.argsort(rank[starts], kind="stable")]


def find_interval(values: np.ndarray, array: np.ndarray, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The interval of the suffix array that begins with each query; row i of ``queries`` has ``lengths[i]`` values."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(array))

    def edge(low: np.ndarray, high: np.ndarray, wanted: np.ndarray, at: int, after: bool) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            half = (low + high) >> 1
            found = values[array[np.minimum(half, len(array) - 1)] + at]
            right = (found <= wanted if after else found < wanted) & open_
            low, high = np.where(right, half + 1, low), np.where(open_ & ~right, half, high)
        return low

    for at in range(queries.shape[1]):
        live = np.flatnonzero((low < high) & (lengths > at))
        if len(live):
            wanted = queries[live, at]
            low[live], high[live] = edge(low[live], high[live], wanted, at, False), edge(low[live], high[live], wanted, at, True)
    return low, high


def overlap_with(ids: list[str], texts: pa.Array, window: int) -> Callable[[pa.Array], pa.Array]:
    """A function that gives ``OVERLAP`` of each document text with the benchmark items."""
    items = W.split_words(texts, W.ALNUM, lower=True)
    vocabulary, item_words = np.unique(W.word_hashes(items), return_inverse=True)
    sizes = items.counts
    made = np.where(sizes >= window, sizes - window + 1, np.minimum(sizes, 1))
    begins = np.repeat(items.first[:-1] - (np.cumsum(made) - made), made) + np.arange(made.sum())
    item_of = np.repeat(np.arange(len(sizes)), made)
    lengths = np.minimum(sizes, window)[item_of]
    padded = np.concatenate([item_words + 1, np.zeros(window, np.int64)])
    queries = padded[begins[:, None] + np.arange(window)]
    shortest = int(lengths.min()) if len(lengths) else 1
    names = np.array(ids, dtype=object)

    def measure(text: pa.Array) -> pa.Array:
        words = W.split_words(text, W.ALNUM, lower=True)
        hashes, total = W.word_hashes(words), len(words.starts)
        near = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
        values = np.where(vocabulary[near] == hashes, near + 1, 0) if len(vocabulary) else np.zeros(total, np.int64)
        # A suffix matters if its first words, as many as the shortest item window has, all occur in the benchmark.
        gaps = np.concatenate([[0], np.cumsum(values == 0)])
        reach = np.arange(total) + shortest
        stop = np.repeat(words.first[1:], words.counts)
        starts = np.flatnonzero((reach <= stop) & (gaps[np.minimum(reach, total)] == gaps[:total]))
        used = covered(starts, shortest, total)
        # The compact sequence keeps those stretches, with a zero after each and after each text.
        place = np.flatnonzero(used)
        broken = np.diff(place, append=-1) != 1
        broken |= np.isin(place + 1, words.first)
        new = np.arange(len(place)) + np.concatenate([[0], np.cumsum(broken)[:-1]]) if len(place) else place
        sequence = np.zeros((int(new[-1]) + 1 if len(new) else 0) + window + 1, np.int64)
        sequence[new] = values[place]
        back = np.zeros(len(sequence), np.int64)
        back[new] = place
        array = suffix_array(sequence, new[np.searchsorted(place, starts)], window)
        low, high = find_interval(sequence, array, queries, lengths) if len(array) else (np.zeros(len(queries), np.int64),) * 2
        count = high - low
        query = np.repeat(np.arange(len(count)), count)
        at = back[array[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]] if len(query) else query
        return _summary(words, at, query)

    def _summary(words: W.Words, at: np.ndarray, query: np.ndarray) -> pa.Array:
        n, total = len(words.counts), len(words.starts)
        hit = covered(at, lengths[query], total) if len(at) else np.zeros(total, bool)
        row = np.searchsorted(words.first, at, side="right") - 1
        # Windows of one item that move on together in a document are one longer match.
        order = np.lexsort((at, at - begins[query], item_of[query], row))
        row, at, query = row[order], at[order], query[order]
        joined = np.zeros(len(at), bool)
        joined[1:] = (np.diff(at) == 1) & (np.diff(at - begins[query]) == 0) & (np.diff(item_of[query]) == 0) & (np.diff(row) == 0)
        heads = np.flatnonzero(~joined)
        tails = np.concatenate([heads[1:], [len(at)]])[: len(heads)] - 1
        size = at[tails] + lengths[query[tails]] - at[heads]
        best = heads[np.lexsort((at[heads], -size, row[heads]))]
        length_of = dict(zip(heads.tolist(), size.tolist()))
        first = best[np.unique(row[best], return_index=True)[1]]
        longest = {int(row[i]): (length_of[int(i)], names[item_of[query[i]]], int(at[i] - words.first[row[i]])) for i in first}
        items: list[set] = [set() for _ in range(n)]
        for r, i in np.unique(np.stack([row, item_of[query]], 1), axis=0) if len(row) else ():
            items[r].add(names[i])
        begin = hit & ~np.concatenate([[False], hit[:-1]])[:total]
        end = hit & ~np.concatenate([hit[1:], [False]])[:total]
        edge = np.zeros(total + 1, bool)
        edge[words.first] = True
        begin |= hit & edge[:-1]
        end |= hit & edge[1:]
        shift = np.repeat(words.first[:-1], words.counts)
        spans = [
            pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sums(flag, words.first))]).astype(np.int32), (np.flatnonzero(flag) - shift[flag] + more).astype(np.int64))
            for flag, more in ((begin, 0), (end, 1))
        ]
        return struct_array(
            n_words=words.counts.astype(np.int64),
            n_hit=sums(hit, words.first),
            item_ids=pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            longest=pa.array([longest.get(i, (0,))[0] for i in range(n)], pa.int64()),
            longest_item=pa.array([longest[i][1] if i in longest else None for i in range(n)], pa.string()),
            longest_at=pa.array([longest[i][2] if i in longest else None for i in range(n)], pa.int64()),
            hit_from=spans[0],
            hit_to=spans[1],
        )

    return measure


def _merge(one: str, two: str) -> F.Column:
    """Overlap with two parts of a benchmark together."""
    spans = F.array_sort(F.concat(*[F.arrays_zip(F.col(f"{x}.hit_from").alias("a"), F.col(f"{x}.hit_to").alias("b")) for x in (one, two)]))
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))

    def more(acc: F.Column, x: F.Column) -> F.Column:
        end = F.greatest(acc["end"], x["b"])
        return F.struct(end.alias("end"), (acc["n"] + end - F.greatest(acc["end"], F.least(x["a"], end))).alias("n"))

    better = F.when(F.col(f"{two}.longest") > F.col(f"{one}.longest"), F.col(two)).otherwise(F.col(one))
    merged = better.withField("n_hit", F.aggregate(spans, start, more)["n"])
    merged = merged.withField("item_ids", F.array_sort(F.array_union(f"{one}.item_ids", f"{two}.item_ids")))
    return merged.withField("hit_from", F.transform(spans, lambda x: x["a"])).withField("hit_to", F.transform(spans, lambda x: x["b"]))


def _write_parts(benchmark: DataFrame, most_bytes: int) -> list[str]:
    """Write the items to the shared folder in parts of little over ``most_bytes``, and return the parts' folders."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    size = F.octet_length("text").cast("long")
    total = items.agg(F.sum(size)).first()[0]
    if total is None:
        return []
    # Items are dealt evenly by hash, and a share that got too much is cut once more.
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(total // most_bytes + 1))
    before = F.sum(size).over(Window.partitionBy("share").orderBy("item_id", "text").rowsBetween(Window.unboundedPreceding, -1))
    cut = F.floor(F.coalesce(before, F.lit(0)) / most_bytes)
    path = fresh_path(spark, "benchmark")
    items.withColumn("share", share).withColumn("part", F.concat_ws("-", "share", cut)).drop("share").write.partitionBy("part").parquet(path)
    return [f"{path}/{name}" for name in children(spark, path) if name.startswith("part=")]


@functools.lru_cache(maxsize=1)
def _part_overlap(folder: str | None, window: int) -> Callable[[pa.Array], pa.Array]:
    """``overlap_with`` the items in one folder, read by the task that needs them; without a folder there are none."""
    if folder is None:
        return overlap_with([], pa.array([], pa.large_string()), window)
    files, path = FileSystem.from_uri(folder)
    items = pq.read_table(path, filesystem=files, columns=["item_id", "text"], partitioning=None).sort_by([("item_id", "ascending"), ("text", "ascending")])
    return overlap_with(items["item_id"].to_pylist(), items["text"].combine_chunks().cast(pa.large_string()), window)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], name: str = "overlap", window: int = WINDOW, benchmark_bytes: int = BENCHMARK_BYTES
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``OVERLAP`` of its texts with the items (item_id, text).

    A null or empty text has no words and no overlap, an item without id or
    text is left out, and items that share an id count as one. Equal rows get
    equal results; an empty table on either side is allowed. Tasks read the items
    from ``spark.checkpoint.dir``, one part at a time, so Arrow must know its kind
    of storage (a mounted folder, HDFS or an object store).
    """
    def with_part(folder: str | None) -> Callable[[pa.Array], pa.Array]:
        return lambda texts: _part_overlap(folder, window)(texts)

    first, *more = _write_parts(benchmark, benchmark_bytes) or [None]
    found = annotate(docs, with_part(first), name, OVERLAP, [*keep, "text"] if "text" not in keep else keep)
    for part in more:
        other = free_name(found, "other")
        found = annotate(found, with_part(part), other, OVERLAP, found.columns).withColumn(name, _merge(name, other)).drop(other)
    return found.select(*[f"`{c}`" for c in keep], name)


def is_contaminated(name: str, percent: int = PERCENT) -> F.Column:
    """Whether enough of a document's words are benchmark text."""
    return F.expr(f"`{name}`.n_hit > 0 and 100 * `{name}`.n_hit >= {int(percent)} * `{name}`.n_words")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated by the benchmark."""
    name = free_name(docs, "overlap")
    return benchmark_overlap(docs, benchmark, docs.columns, name).where(~is_contaminated(name)).select(*[f"`{c}`" for c in docs.columns])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap and verdict for every row of the documents table."""
    found = benchmark_overlap(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated("overlap").alias("contaminated"),
        "overlap.longest",
        "overlap.longest_item",
        "overlap.longest_at",
    )
