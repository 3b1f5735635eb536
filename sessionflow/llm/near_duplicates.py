"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard.

A document is the set of its distinct word shingles. Documents with equal
sets form a class at once. One permutation scatters the shingles over a ring
of 2^32 places; a second one, turned by k places, gives signature coordinate
k as the least value of the set. Classes that agree on all rows of a band are
candidates, and a pair is linked only if its full sets are similar enough.

Candidates of a band are first held against its smallest member, so a large
group of near copies costs one comparison for each member and band. Where a
band then still has members of different components, all are compared: pair by
pair in small bands, and block by block, without a row for each pair, in large
ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import words as W
from sessionflow.llm.staging import staged
from sessionflow.sources.tables import load_table

SHINGLE_WORDS = 5
PERCENT = 85

#: 32 bands of 5 miss a pair once in 10^8 at 85 % similarity, and three times in 10^6 at 80 %.
BANDS, BAND_ROWS = 32, 5

#: Bands with more members are compared in blocks of about BLOCK_MEMBERS.
SMALL_BAND, BLOCK_MEMBERS = 12, 256


def _scatter(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def circulant_minhash(values: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates of each set; sets lie one after another and none is empty."""
    places = (W.mix(values) >> np.uint64(32)).astype(np.uint32)
    begins = np.concatenate([[0], np.cumsum(counts)[:-1]])
    out = np.empty((len(counts), size), np.uint32)
    for k in range(size):
        out[:, k] = np.minimum.reduceat(_scatter(places + np.uint32(k)), begins)
    return out


def shingle_sets(text: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a block, as row-tagged hashes, and their counts."""
    words = W.split_words(text, W.SPACED, lower=True)
    return W.distinct_in_row(*W.windows(W.word_hashes(words), words.first, shingle_words))


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Per document: its number of shingles, two hashes of the set, and a hash for each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in W.blocks(batches, "text"):
            keys, counts = shingle_sets(block.column("text"), shingle_words)
            full = np.flatnonzero(counts)
            values = keys & np.uint64((1 << 52) - 1)
            bucket = np.zeros((len(counts), bands), np.uint64)
            names = np.zeros((len(counts), 2), np.uint64)
            if len(full):
                begins = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
                names[full, 0] = np.add.reduceat(W.mix(values), begins)
                names[full, 1] = np.add.reduceat(W.mix(values ^ np.uint64(0xA5A5A5A5A5A5)), begins)
                coordinates = circulant_minhash(values, counts[full], bands * band_rows).astype(np.uint64)
                mixed = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(full), bands))
                for r in range(band_rows):
                    mixed = W.mix(mixed * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, r::band_rows])
                bucket[full] = mixed
            sizes = np.where(counts > 0, bands, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(counts.astype(np.int64)),
                    pa.array(names[:, 0].astype(np.int64)),
                    pa.array(names[:, 1].astype(np.int64)),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(bucket[full].ravel().astype(np.int64))),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets overlap by ``percent`` or more."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in W.blocks(batches, "text"):
            one, n = shingle_sets(block.column("text"), shingle_words)
            other, m = shingle_sets(block.column("other"), shingle_words)
            shared = np.intersect1d(one, other, assume_unique=True)
            both = np.bincount((shared >> np.uint64(52)).astype(np.int64), minlength=len(n))
            keep = pa.array((both > 0) & (100 * both >= percent * (n + m - both)))
            yield block.select(["a", "b"]).filter(keep)

    with_a = pairs.join(texts.withColumnRenamed("doc_id", "a"), "a")
    with_b = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
    return with_b.select("a", "b", "text", "other").mapInArrow(verify, "a long, b long")


def links_in_blocks(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar within each band of ``members`` (band, node, members)."""
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    placed = members.select("band", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    met = placed.select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), F.col("node").alias("doc_id"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node, text = group.column("doc_id").to_numpy(), group.column("text").combine_chunks()
        found = [shingle_sets(text.slice(i, W.BLOCK_ROWS), shingle_words) for i in range(0, len(node), W.BLOCK_ROWS)]
        row = np.concatenate([(keys >> np.uint64(52)).astype(np.int64) + i * W.BLOCK_ROWS for i, (keys, _) in enumerate(found)])
        size = np.concatenate([counts for _, counts in found])
        which = np.unique(np.concatenate([keys & np.uint64((1 << 52) - 1) for keys, _ in found]), return_inverse=True)[1]
        order = np.argsort(which, kind="stable")
        row, which = row[order], which[order]
        shared = np.zeros((len(node), len(node)), np.float32)
        for first in range(0, int(which[-1]) + 1 if len(which) else 0, 4096):
            low, high = np.searchsorted(which, [first, first + 4096])
            held = np.zeros((len(node), 4096), np.float32)
            held[row[low:high], which[low:high] - first] = 1
            shared += held @ held.T
        similar = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
        label = np.arange(len(node))
        while True:
            least = np.where(similar, label[None, :], len(node)).min(axis=1, initial=len(node))
            least = np.minimum(label, least)
            if (least == label).all():
                break
            label = least
        linked = np.flatnonzero(label != np.arange(len(node)))
        return pa.table({"a": node[label[linked]], "b": node[linked]})

    return met.join(texts, "doc_id").groupBy("band", "i", "j").applyInArrow(compare, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links (a, b); a component is named by one of its nodes.

    Each round merges every node into a neighbour and keeps only links between
    the merged nodes. Rounds alternate between the smallest neighbour, which
    finishes a star at once, and a pseudo-random one, which shortens chains.
    """
    names, step = None, 0
    links = links.where("a <> b")
    while True:
        order = (lambda c: F.col(c)) if step % 2 == 0 else (lambda c, s=step: F.xxhash64(F.col(c), F.lit(s)))
        both = links.select("a", "b").union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.struct(order("b").alias("o"), F.col("b").alias("n"))).alias("m"))
        merged = staged(least.select(F.col("a").alias("node"), F.when(F.col("m.o") < order("a"), F.col("m.n")).otherwise(F.col("a")).alias("into")), "components")
        if names is None:
            names = merged.select("node", F.col("into").alias("component"))
        else:
            after = merged.select(F.col("node").alias("component"), "into")
            names = names.join(after, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
        for c in ("a", "b"):
            links = links.join(merged.select(F.col("node").alias(c), F.col("into").alias("into_" + c)), c)
        links = staged(links.select(F.col("into_a").alias("a"), F.col("into_b").alias("b")).where("a <> b").distinct(), "links")
        step += 1
        if links.isEmpty():
            return names


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, bands: int = BANDS, band_rows: int = BAND_ROWS
) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets overlap by ``percent`` or more, directly or through others.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row;
    ``component_id`` is the smallest doc_id of the group and the row that bears
    it is kept. Texts without words, or null, are linked with nothing. Equal
    rows are all returned and belong to one group. A row without a doc_id is
    kept and has no component. If one doc_id has several texts, a link of any
    of them counts for that doc_id. Other columns are ignored.
    """
    signed = staged(signatures(docs, shingle_words, bands, band_rows), "signatures")
    named = signed.where("n_shingles > 0 and doc_id is not null")
    classes = staged(named.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "classes")

    spread = classes.select("node", "n_shingles", F.explode("bands").alias("band"))
    first = spread.groupBy("band").agg(F.min(F.struct("node", "n_shingles")).alias("first"), F.count("*").alias("members")).where("members > 1")
    shared = staged(spread.join(first, "band"), "bands")
    wanted = shared.select(F.col("node").alias("doc_id")).distinct()
    texts = staged(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), "candidates")

    alike = f"100 * least(n_a, n_shingles) >= {int(percent)} * greatest(n_a, n_shingles)"
    stars = shared.where("first.node <> node").select(F.col("first.node").alias("a"), F.col("first.n_shingles").alias("n_a"), F.col("node").alias("b"), "n_shingles")
    # Staged, so that Spark can split the rows of a document with very many copies over several tasks.
    stars = staged(stars.where(alike).select("a", "b").distinct(), "stars")
    links = staged(similar_pairs(stars, texts, shingle_words, percent), "similar")

    grouped = staged(connected_components(links), "grouped")
    member = shared.join(grouped, "node", "left").select("band", "members", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    split = member.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("band")
    open_bands = staged(member.join(split, "band"), "open_bands")
    small = open_bands.where(F.col("members") <= SMALL_BAND)
    left, right = small, small.select("band", F.col("node").alias("a"), F.col("n_shingles").alias("n_a"), F.col("component").alias("c_a"))
    rest = left.join(right, "band").where("a < node and component <> c_a").where(alike).select("a", F.col("node").alias("b")).distinct()
    more = similar_pairs(rest.join(stars, ["a", "b"], "left_anti"), texts, shingle_words, percent)
    large = links_in_blocks(open_bands.where(F.col("members") > SMALL_BAND), texts, shingle_words, percent)
    links = staged(links.union(more).union(large), "similar")

    grouped = connected_components(links)
    least = grouped.groupBy("component").agg(F.min("node").alias("component_id"))
    of_class = classes.join(grouped.join(least, "component").select("node", "component_id"), "node", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component_id", "node").alias("component_id")
    )
    joined = signed.drop("bands").join(of_class, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(load_table(spark, data_dir, "documents"))
