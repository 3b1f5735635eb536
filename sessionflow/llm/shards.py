"""A uniform shuffle of a table into shards of exact sizes.

Input rows come in partitions, and a communication matrix says how many rows of
each go to each shard. Its entries are drawn from the multivariate
hypergeometric distribution, as a full shuffle would give them. Every partition
permutes its rows and deals them out by its line of the matrix, the rows are
exchanged, and every shard permutes what it got.

Nobody holds the whole matrix: a task works out its own line by halving the
list of partitions again and again, with draws that depend only on the seed.
Large shards consist of blocks, which are drawn, exchanged and permuted alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.staging import addressed, free_name, staged
from sessionflow.sources.tables import load_table

SHARDS = 8

#: Rows of an input partition, and the most rows of a block of a shard.
PART_ROWS = BLOCK_ROWS = 1 << 17

#: NumPy draws exactly from populations below this.
_EXACT = 10**9


def draw_without_replacement(rng: np.random.Generator, colours: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` draws have each colour.

    While more than 10^9 are left, a colour's count is drawn binomially. A
    colour is then a tiny part of the whole, where the two distributions agree.
    """
    out, left, at = np.zeros(len(colours), np.int64), int(colours.sum()), 0
    while left >= _EXACT:
        size = int(colours[at])
        out[at] = np.clip(rng.binomial(size, n / left), max(0, n - left + size), n)
        n, left, at = n - int(out[at]), left - size, at + 1
    out[at:] = rng.multivariate_hypergeometric(colours[at:], n, method="marginals")
    return out


def matrix_line(part: int, ends: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """How many rows partition ``part`` sends to each block; ``ends`` are running totals of partition rows."""
    low, high = 0, len(ends)
    while high - low > 1:
        half = (low + high) // 2
        before = ends[low - 1] if low else 0
        left = draw_without_replacement(np.random.default_rng([seed, low, high]), sizes, int(ends[half - 1] - before))
        low, high, sizes = (low, half, left) if part < half else (half, high, sizes - left)
    return sizes


def _partitions(rows: DataFrame, file: str, at: str) -> list:
    part = F.floor(F.col(at) / PART_ROWS)
    counted = rows.groupBy(F.col(file).alias("file"), part.alias("part")).agg(F.count("*").alias("n"), F.max(F.col(at) % PART_ROWS).alias("last"))
    return sorted(counted.collect())


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal all rows of ``docs`` into shards whose sizes differ by one at most, in a uniformly random order.

    Returns every row with its columns and two new ones: ``shard`` (int, from 0)
    and ``slot`` (long, its place in the shard, gapless from 0). What the
    columns hold doesn't matter, so nulls, equal rows and long texts are dealt
    like others; with fewer rows than shards some shards stay empty. The same
    files and seed give the same result.
    """
    rows, file, at = addressed(docs)
    parts = _partitions(rows, file, at)
    if any(p["last"] + 1 != p["n"] for p in parts):  # rows of the files were filtered out
        rows, file, at = addressed(staged(docs, "rows"))
        parts = _partitions(rows, file, at)
    ends = np.cumsum([p["n"] for p in parts], dtype=np.int64)
    total = int(ends[-1]) if parts else 0
    blocks = max(1, -(-total // (shards * block_rows)))
    per_shard = total // shards + (np.arange(shards) < total % shards)
    sizes = np.concatenate([n // blocks + (np.arange(blocks) < n % blocks) for n in per_shard]).astype(np.int64)
    number = {(p["file"], p["part"]): i for i, p in enumerate(parts)}

    @F.pandas_udf("long")
    def deal(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        held, order = None, np.zeros(0, np.int64)
        for files, places in columns:
            out = np.zeros(len(files), np.int64)
            keys = pd.DataFrame({"file": files.to_numpy(), "part": places.to_numpy() // PART_ROWS})
            for key, which in keys.groupby(["file", "part"]).indices.items():
                if key != held:
                    held, part = key, number[key]
                    line = matrix_line(part, ends, sizes, seed)
                    order = np.random.default_rng([seed, part]).permutation(np.repeat(np.arange(len(line)), line))
                out[which] = order[places.to_numpy()[which] % PART_ROWS]
            yield pd.Series(out)

    block, shard, slot = free_name(rows, "block"), free_name(docs, "shard"), free_name(docs, "slot")
    dealt = rows.withColumn(block, deal(file, at))
    again = Window.partitionBy(block).orderBy(F.xxhash64(F.lit(seed), file, at), file, at)
    before = F.element_at(F.lit((np.cumsum(sizes) - sizes - np.repeat(np.cumsum(per_shard) - per_shard, blocks)).tolist()), F.col(block).cast("int") + 1)
    return dealt.select(
        *[f"`{c}`" for c in docs.columns],
        F.floor(F.col(block) / blocks).cast("int").alias(shard),
        (before + F.row_number().over(again) - 1).cast("bigint").alias(slot),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every row of the documents table, with size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return shuffle_into_shards(docs).withColumn("grown_shard", F.lit(None).cast("int"))
