"""Remove later copies of line runs that repeat across or within documents.

Every document is a sequence of line ids. Only lines that occur more than once
can be part of a repeated run, so the suffix array holds the suffixes that
start at such lines. It is built by prefix doubling: suffixes ranked by their
first 2^k lines are ranked by 2^(k+1) lines with the rank found 2^k lines on.
A rank is the pair (first line's id, number of smaller suffixes with that first
line), so ranks of different first lines are refined apart from each other.

Suffixes that share their first m lines form an interval of the array whose
longest common prefix is at least m; two overlapping blocks of ranked length
tell which ones. The shortest runs that reach the word limit, taken from every
line onwards and backwards, cover each maximal repeated run exactly. In each
interval the first run, by document and line, stays and the others go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from sessionflow.llm.staging import addressed, bind, free_name, staged
from sessionflow.sources.tables import load_table

MIN_WORDS = 50

#: One or more white-space characters between words.
_GAP = r"[\x20\x09-\x0D]+"


def repeated_lines(lines: DataFrame) -> DataFrame:
    """The lines whose text occurs more than once.

    The repeated ones are staged first: Spark can split a common line's rows
    over several tasks only if the other side comes as it is stored.
    """
    again = staged(lines.groupBy("line").count().where("count > 1").select("line"), "repeats")
    return lines.join(again, "line")


def refine(suffixes: DataFrame, length: int) -> DataFrame:
    """Rank suffixes by their first ``2 * length`` lines, given their ranks by ``length`` lines."""
    ahead = Window.partitionBy("file", "at").orderBy("seq").rangeBetween(length, length)
    rank = F.struct("line", "smaller")
    with_next = suffixes.withColumn("next", F.max(rank).over(ahead))
    with_next = with_next.select(
        "file", "at", "seq", "line", "smaller", F.coalesce("next.line", F.lit(0)).alias("next_line"), F.coalesce("next.smaller", F.lit(-1)).alias("next_smaller")
    )
    pairs = with_next.groupBy("line", "smaller", "next_line", "next_smaller").agg(F.count("*").alias("n"))
    before = Window.partitionBy("line", "smaller").orderBy("next_line", "next_smaller").rowsBetween(Window.unboundedPreceding, -1)
    ranks = pairs.withColumn("refined", F.col("smaller") + F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    joined = with_next.join(ranks, ["line", "smaller", "next_line", "next_smaller"])
    return joined.select("file", "at", "seq", "line", F.col("refined").alias("smaller"))


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``file, at, start, length`` of the shortest runs of at least ``min_words`` words, from each line on and back."""
    order = Window.partitionBy("file", "at").orderBy("seq")
    start = F.struct(F.lit(0).cast("int").alias("n"), F.lit(0).cast("bigint").alias("words"))

    def reach(window: Window, sign: int) -> F.Column:
        def step(acc, x):
            follows = (acc["words"] < min_words) & (x["seq"] == F.col("seq") + sign * acc["n"])
            more = F.struct((acc["n"] + 1).alias("n"), (acc["words"] + x["words"]).alias("words"))
            return F.when(follows, more).otherwise(acc)

        near = F.array_sort(F.collect_list(F.struct((F.col("seq") * sign).alias("by"), "seq", "words")).over(window))
        return F.when(F.col("words") >= min_words, F.struct(F.lit(1).alias("n"), F.col("words"))).otherwise(F.aggregate(near, start, step))

    on = lines.withColumn("run", reach(order.rangeBetween(0, min_words - 1), 1)).withColumn("start", F.col("seq"))
    back = lines.withColumn("run", reach(order.rangeBetween(1 - min_words, 0), -1))
    back = back.withColumn("start", F.col("seq") - F.col("run.n") + 1)
    both = [x.where(F.col("run.words") >= min_words).select("file", "at", "doc_id", "start", F.col("run.n").alias("length")) for x in (on, back)]
    return both[0].union(both[1]).distinct()


def later_copies(lines: DataFrame, min_words: int) -> DataFrame:
    """``file, at, seqs``: per document, the lines that belong to a later copy of a repeated run.

    ``lines`` has ``file, at, doc_id, seq, words, line``; ``seq`` counts a
    document's lines that hold words, ``line`` is the id of a line's text.
    """
    lines = staged(repeated_lines(lines), "repeated_lines")
    runs = staged(shortest_runs(lines, min_words), "runs")
    longest = runs.agg(F.max("length")).first()[0] or 0
    suffixes = lines.select("file", "at", "seq", "line", F.lit(0).cast("bigint").alias("smaller"))
    copies, length = [], 1
    while length <= longest:
        if length > 1:
            suffixes = staged(refine(suffixes, length // 2), "suffixes")
        here = runs.where((F.col("length") >= length) & (F.col("length") < 2 * length))
        head = suffixes.select("file", "at", F.col("seq").alias("start"), F.struct("line", "smaller").alias("head"))
        tail = suffixes.select("file", "at", F.col("seq").alias("last"), F.struct("line", "smaller").alias("tail"))
        ranked = here.join(head, ["file", "at", "start"]).withColumn("last", F.col("start") + F.col("length") - length)
        ranked = ranked.join(tail, ["file", "at", "last"]) if length > 1 else ranked.withColumn("tail", F.col("head"))
        place = F.struct("doc_id", "file", "at", "start")
        first = ranked.groupBy("length", "head", "tail").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        later = ranked.join(first, ["length", "head", "tail"]).where(place != F.col("first"))
        same = (F.col("first.file") == F.col("file")) & (F.col("first.at") == F.col("at"))
        begin = F.when(same, F.greatest("start", F.col("first.start") + F.col("length"))).otherwise(F.col("start"))
        end = F.col("start") + F.col("length") - 1
        copies.append(later.select("file", "at", begin.alias("begin"), end.alias("end")).where("begin <= end"))
        length *= 2
    if not copies:
        return lines.select("file", "at", F.array("seq").alias("seqs")).where("false")
    covered = reduce(DataFrame.union, copies).select("file", "at", F.explode(F.sequence("begin", "end")).alias("seq"))
    return covered.groupBy("file", "at").agg(F.collect_set("seq").alias("seqs"))


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the later copies of line runs of ``min_words`` words or more.

    Returns every row with its own columns, ``text`` without those lines, and
    the new column ``removed_lines`` (long). The copy in the smallest doc_id
    stays; among equal rows, or rows without a doc_id, the first stored one.
    Lines without words neither count nor break a run, and stay. A null or
    empty text stays as it is. A later copy may lose all its lines; its text is
    then empty. Of equal lines at least one always stays.
    """
    rows, file, at = addressed(docs)
    removed = free_name(docs, "removed_lines")
    parts = F.split("text", "\n", -1)
    words = F.when(F.col("text").isNotNull(), parts)
    measured = F.transform(words, lambda x: F.struct(F.xxhash64(x).alias("line"), _count_words(x).alias("words")))
    full = F.filter(measured, lambda x: x["words"] > 0)
    lines = rows.select(F.col(file).alias("file"), F.col(at).alias("at"), "doc_id", F.posexplode(full).alias("seq", "of")).select(
        "file", "at", "doc_id", "seq", "of.line", "of.words"
    )
    gone = later_copies(staged(lines, "lines"), min_words).select(F.col("file").alias(file), F.col("at").alias(at), F.col("seqs").alias(removed))
    joined = rows.join(gone, [file, at], "left")

    def numbers(lines: F.Column) -> F.Column:
        return F.sequence(F.lit(0), F.size(lines) - 1)

    def without(lines: F.Column, full: F.Column) -> F.Column:
        kept = F.array_except(numbers(lines), F.transform(F.col(removed), lambda s: F.get(full, s)))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    def shortened(lines: F.Column) -> F.Column:
        full = F.filter(numbers(lines), lambda i: F.get(lines, i).rlike(r"[^\x20\x09-\x0D]"))
        return bind(full, lambda held: without(lines, held))

    text = F.when(F.col(removed).isNull(), F.col("text")).otherwise(bind(parts, shortened))
    count = F.coalesce(F.size(removed), F.lit(0)).cast("bigint")
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns], count.alias(removed))


def _count_words(line: F.Column) -> F.Column:
    """Words between white space."""
    return F.size(F.array_remove(F.split(line, _GAP), "")).cast("bigint")


def document_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table without later copies of repeated line runs."""
    return remove_repeated_runs(load_table(spark, data_dir, "documents").select("doc_id", "text"))
