"""The language of web pages from their text, markup, address and host.

Byte trigrams of documents in known languages give text likelihoods. What a
page's markup declares is weighed by how often each declaration goes with each
language. The prior of a host is smoothed towards that of its address suffix,
and this towards that of all pages; both come from grouped sums of what the
texts say. The parts are then combined by Bayes' rule.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import words as W
from sessionflow.llm.annotate import annotate
from sessionflow.llm.staging import staged
from sessionflow.sources.tables import load_table

#: Trigrams are counted in so many hash buckets.
BUCKETS = 1 << 14

#: Neighbouring trigrams share letters, so each counts as this part of a piece of evidence.
INDEPENDENT = 0.2

#: Pages of evidence that a wider group's prior is worth to a narrower one.
WEIGHT = 5.0

#: Where a part of a page begins that holds no text, and where such parts end. A named character is a part by itself.
_BEGIN = re.compile(r"(?i)<(?:(script|style)\b|(!--))?|&#?\w+;")
_ENDS = {"script": re.compile(r"(?i)</script\s*>"), "style": re.compile(r"(?i)</style\s*>"), "!--": re.compile("-->"), "tag": re.compile(">")}


def visible_text(html: str) -> str:
    """A page with blanks in place of scripts, styles, comments, tags and named characters.

    What is never closed counts as a tag, or as text if no tag ends after it. An
    end that is missing is looked for once, not for each beginning.
    """
    missing: set[str] = set()

    def end(kind: str, at: int) -> int:
        found = None if kind in missing else _ENDS[kind].search(html, at)
        if not found:
            missing.add(kind)
        return found.end() if found else 0

    parts, done, at = [], 0, 0
    while begin := _BEGIN.search(html, at):
        kind = (begin[1] or begin[2] or "").lower()
        at = begin.end() if begin[0][0] == "&" else kind and end(kind, begin.end()) or end("tag", begin.start())
        if at:
            parts.append(html[done : begin.start()])
            done = at
        else:
            at = begin.start() + 1
    return " ".join([*parts, html[done:]])


def trigram_buckets(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all trigrams that hold a letter, and the text that each belongs to."""
    data, offsets = W.text_bytes(text)
    plain = np.where(W.ALNUM[data], W.LOWER[data], ord(" ")).astype(np.uint64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    codes = plain[:-2] << np.uint64(16) | plain[1:-1] << np.uint64(8) | plain[2:]
    used = (row[:-2] == row[2:]) & (codes != 0x202020)
    return (W.mix(codes[used]) % np.uint64(BUCKETS)).astype(np.int64), row[:-2][used]


def language_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (text, lang) and the log probability of each trigram bucket in each.

    All documents count. What reaches the driver is one number for each
    language and bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for block in W.blocks(batches, "text"):
            buckets, row = trigram_buckets(block.column("text"))
            names, which = np.unique(block.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            counts = np.bincount(which[row] * BUCKETS + buckets, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, line in zip(names, counts):
                total[name] = total.get(name, 0) + line
        for name, line in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * BUCKETS), pa.array(np.arange(BUCKETS)), pa.array(line)], names=["lang", "bucket", "n"])

    counted = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = rows.pivot(index="lang", columns="bucket", values="n").fillna(0).sort_index()
    counts = table.to_numpy(float) + 0.5
    return table.index.tolist(), np.log(counts / counts.sum(axis=1, keepdims=True)) if len(table) else np.zeros((0, BUCKETS))


def text_likelihood(model: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """A function that gives each page's log likelihood in every language of the model."""

    def measure(html: pa.Array) -> pa.Array:
        text = pa.array([visible_text(x or "") for x in html.to_pylist()], pa.large_string())
        buckets, row = trigram_buckets(text)
        sums = [np.bincount(row, weights=line[buckets], minlength=len(text)) * INDEPENDENT for line in model]
        flat = np.stack(sums, axis=1).ravel() if sums else np.zeros(0)
        return pa.ListArray.from_arrays(np.arange(len(text) + 1, dtype=np.int32) * len(model), pa.array(flat))

    return measure


def _softmax(scores: F.Column) -> F.Column:
    """Probabilities from log weights."""
    weights = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The language of every page (page_id, url, html), learned from ``docs`` (text, lang).

    Returns ``page_id, lang, probability, text_lang, declared, host``; among
    equally likely languages the first by name is taken. A page without text is
    judged by markup, suffix and host, and null parts say nothing. Equal rows
    get equal results and other columns are ignored. Without any document in a
    known language, ``lang`` is null.
    """
    languages, model = language_model(docs)
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select("page_id", none.alias("lang"), F.lit(None).cast("double").alias("probability"), none.alias("text_lang"), none.alias("declared"), none.alias("host"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html[^>]*?\slang\s*=\s*["']?([A-Za-z]{2,3})""", 1))
    known = pages.select("page_id", host.alias("host"), declared.alias("declared"), F.col("html").alias("text"))
    read = annotate(known, text_likelihood(model), "likelihood", "array<double>", ["page_id", "host", "declared"])
    read = staged(read.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("says", _softmax(F.col("likelihood"))), "page_texts")

    n = range(len(languages))
    totals = [F.sum(F.col("says")[i]) for i in n]
    everywhere = read.agg(F.array(*totals).alias("of_all"))
    by_suffix = read.groupBy("suffix").agg(F.array(*totals).alias("of_suffix"))
    by_host = read.groupBy("host").agg(F.array(*totals).alias("of_host"))
    by_declared = read.groupBy("declared").agg(F.array(*totals).alias("of_declared"))
    overall = [x or 0.0 for x in everywhere.first()[0]]
    share = [(x + 1) / (sum(overall) + len(languages)) for x in overall]

    def smoothed(own: str, wider: list[F.Column]) -> list[F.Column]:
        """A group's shares without the page itself, with ``WEIGHT`` pages of the wider group's."""
        rest = [F.greatest(F.col(own)[i] - F.col("says")[i], F.lit(0.0)) for i in n]
        total = reduce(lambda a, b: a + b, rest)
        return [(rest[i] + WEIGHT * wider[i]) / (total + WEIGHT) for i in n]

    found = read.join(by_suffix, "suffix").join(by_host, "host").join(by_declared, "declared")
    found = found.withColumn("wider", F.array(*smoothed("of_suffix", [F.lit(x) for x in share])))
    found = found.withColumn("prior", F.array(*smoothed("of_host", [F.col("wider")[i] for i in n])))
    markup = smoothed("of_declared", [F.lit(x) for x in share])
    weight = [F.when(F.col("declared") == "", 0.0).otherwise(F.log(markup[i]) - F.log(F.lit(share[i]))) for i in n]
    found = found.withColumn("chance", _softmax(F.array(*[F.col("likelihood")[i] + F.log(F.col("prior")[i]) + weight[i] for i in n])))

    def best(chances: str) -> F.Column:
        return F.element_at(F.lit(languages), F.array_position(chances, F.array_max(chances)).cast("int"))

    return found.select(
        "page_id", best("chance").alias("lang"), F.array_max("chance").alias("probability"), best("says").alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"), F.nullif("host", F.lit("")).alias("host")
    )


def table_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every row of the pages table, learned from the documents table."""
    return page_languages(load_table(spark, data_dir, "pages"), load_table(spark, data_dir, "documents"))
