"""Find personal data by fixed patterns, then by the contexts in which it stands.

Addresses and numbers of a known form are the seeds. The words before and after
a seed are its lexical patterns. Every other word that stands in a pattern of
enough seeds is a candidate. A pattern is trusted for a kind of data as far as
the values seen with it are of that kind, and a value as far as its patterns
are; the two scores are worked out in turns over the graph of patterns and
values until they settle. Values that trusted patterns point to are then personal data as well;
one without a digit may be an ordinary word, and counts only if it stands in
trusted patterns most of the time.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.staging import addressed, bind, staged
from sessionflow.sources.tables import load_table

#: Kinds in the order in which spans that start together are listed. The
#: expressions match what their comments say, without going back over a text.
KINDS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # Four numbers with dots between them.
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Twelve digits or more, with one blank or hyphen at most between two.
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){11,}+",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: A text without this character, or match of this expression, can't hold the kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}

#: Values that must support a pattern, the share they must have of all its values, and scores that patterns and values need.
SUPPORT, EVIDENCE, TRUSTED, CERTAIN = 5, 0.1, 0.8, 0.9

#: Scores have settled once none moves by more than this. They only ever rise, to 1 at most, and settle within some ten turns.
SETTLED, MOST_TURNS = 0.001, 100

#: Stands for each character of known data while the other words are looked at.
HIDDEN = "\x00"


def sums_before(sizes: F.Column) -> F.Column:
    """For each element of an array of longs, the sum of those before it.

    Sums over groups of elements come first, so n elements take n times root n
    steps, and no array is copied for each element.
    """
    zero = F.lit(0).cast("bigint")

    def total(array: F.Column, start: F.Column, count: F.Column) -> F.Column:
        return F.aggregate(F.slice(array, start, count), zero, lambda a, x: a + x)

    def within(x: F.Column) -> F.Column:
        step = F.ceil(F.sqrt(F.size(x))).cast("int")
        groups = F.transform(F.sequence(F.lit(1), F.size(x), step), lambda at: total(x, at, step))
        before = bind(groups, lambda g: F.transform(g, lambda _, i: total(g, F.lit(1), i)))

        def place(i: F.Column, begins: F.Column) -> F.Column:
            group = F.floor(i / step).cast("int")
            return F.get(begins, group) + total(x, group * step + 1, i - group * step)

        return bind(before, lambda begins: F.transform(x, lambda _, i: place(i, begins)))

    return bind(sizes, lambda x: F.when(F.size(x) > 0, within(x)).otherwise(F.array().cast("array<bigint>")))


def located(text: F.Column, pattern: str, hint: str) -> F.Column:
    """Matches in a text: where they start and end, in characters, their value and the words next to them."""
    found, pieces = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def spans(matches: F.Column) -> F.Column:
        sizes = F.transform(matches, lambda x: (F.length(x["gap"]) + F.length(x["value"])).cast("bigint"))

        def span(x: F.Column) -> F.Column:
            start = x["before"] + F.length(x["match"]["gap"])
            word_before = F.reverse(F.regexp_extract(F.reverse(x["match"]["gap"]), r"^\s*+(\S++)", 1))
            word_after = F.regexp_extract(x["match"]["next"], r"^\s*+(\S++)", 1)
            value = x["match"]["value"]
            return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), F.lower(word_before).alias("before"), F.lower(word_after).alias("after"))

        return F.transform(F.arrays_zip(matches.alias("match"), sums_before(sizes).alias("before")), span)

    matches = bind(pieces, lambda p: F.arrays_zip(found.alias("value"), F.slice(p, 1, F.size(p) - 1).alias("gap"), F.slice(p, 2, F.size(p)).alias("next")))
    none = F.array().cast("array<struct<start: bigint, end: bigint, value: string, before: string, after: string>>")
    return F.when(text.rlike(hint), bind(matches, spans)).otherwise(none)


def _luhn(digits: F.Column) -> F.Column:
    """Whether the digits of a number pass the Luhn check."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def is_valid(kind: str, value: F.Column) -> F.Column:
    """Whether a match has the numbers that its kind needs."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def base_spans(text: F.Column) -> F.Column:
    """All spans of the fixed patterns, with their kind and its place in ``KINDS``, ordered by start and kind."""
    each = []
    for order, (kind, pattern) in enumerate(KINDS.items()):
        valid = F.filter(located(text, pattern, HINTS[kind]), lambda x: is_valid(kind, x["value"]))
        each.append(F.transform(valid, lambda x: F.struct(x["start"], F.lit(order).alias("order"), F.lit(kind).alias("kind"), x["end"], x["value"], x["before"], x["after"])))
    return F.array_sort(F.concat(*each))


def without_known_data(text: F.Column) -> F.Column:
    """A text of the same length with ``HIDDEN`` in place of the fixed patterns' spans."""

    def without(kind: str, text: F.Column) -> F.Column:
        found, pieces = F.regexp_extract_all(text, F.lit(KINDS[kind]), F.lit(0)), F.split(text, KINDS[kind], -1)
        covers = F.transform(found, lambda x: F.when(is_valid(kind, x), F.repeat(F.lit(HIDDEN), F.length(x))).otherwise(x))
        parts = F.transform(F.arrays_zip(pieces.alias("piece"), covers.alias("cover")), lambda x: F.concat(x["piece"], F.coalesce(x["cover"], F.lit(""))))
        return F.when(text.rlike(HINTS[kind]), F.array_join(parts, "")).otherwise(text)

    # A number within another kind's span goes with it.
    return reduce(lambda rest, kind: bind(rest, lambda x: without(kind, x)), ("email", "phone", "card", "ip"), text)


def split_words(text: F.Column) -> F.Column:
    """What lies between a text's white space characters, empty where two follow each other."""
    return F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " ")


def pattern_of(side: str, word: F.Column | str) -> F.Column:
    """The number of the pattern that a word forms on one side of a value."""
    return F.xxhash64(F.lit(side), word)


def words_beside(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """``word, pattern`` for each time that a word stands in one of ``patterns`` and is no known data. ``word`` is a hash."""
    words = F.array_remove(split_words(F.lower(without_known_data(F.coalesce("text", F.lit(""))))), "")
    pairs = bind(words, lambda w: F.arrays_zip(w.alias("left"), F.slice(w, 2, F.size(w)).alias("right")))
    pairs = docs.select(F.explode_outer(pairs).alias("x")).where("x.right is not null").select("x.*")
    sides = [F.struct(pattern_of(side, near).alias("pattern"), F.col(word).alias("word")) for side, near, word in (("before", "left", "right"), ("after", "right", "left"))]
    found = pairs.select(F.explode(F.array(*sides)).alias("x")).select("x.*").join(patterns, "pattern", "left_semi")
    return found.where(~F.col("word").contains(HIDDEN)).select(F.xxhash64("word").alias("word"), "pattern")


def trusted_values(seeds: DataFrame, docs: DataFrame) -> DataFrame:
    """``word, kind, beside`` of the words that the patterns around them give away.

    ``seeds`` has ``value, kind, before, after`` for every occurrence of known
    data in ``docs``. ``word`` is a hash, and ``beside`` tells how often the word
    stands in trusted patterns.
    """
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("near")) for side in ("before", "after")])
    known = seeds.select("value", "kind", F.explode(sides).alias("x")).where("x.near != ''")
    known = staged(known.select("value", "kind", "x.side", F.xxhash64("x.side", "x.near").alias("pattern")).distinct(), "seed_patterns")
    counts = staged(known.groupBy("pattern", "side", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= SUPPORT), "patterns")
    # Ordinary words stand beside far too many others to give any away. An estimate, wrong by a tenth, finds most of them first.
    open_words = words_beside(docs, counts.select("pattern").distinct()).groupBy("pattern").agg(F.approx_count_distinct("word", 0.1).alias("words"))
    likely = counts.join(open_words, "pattern", "left").where(F.coalesce("words", F.lit(0)) * EVIDENCE <= 2 * F.col("seeds"))
    names = staged(likely.select("pattern").distinct(), "patterns")
    edges = staged(words_beside(docs, names).groupBy("word", "pattern").agg(F.count("*").alias("times")), "open_values")
    sizes = known.join(names, "pattern", "left_semi").groupBy("pattern").count().union(edges.groupBy("pattern").count())
    sizes = staged(sizes.groupBy("pattern").agg(F.sum("count").alias("size")), "pattern_sizes")
    share = F.col("seeds") / F.col("size")
    patterns = counts.join(sizes, "pattern").where(share >= EVIDENCE).select("pattern", "side", "kind", share.alias("share"), share.alias("trust"))
    patterns = staged(patterns, "patterns")
    doubt = F.log(F.greatest(1 - F.col("trust"), F.lit(1e-6)))
    for _ in range(MOST_TURNS):
        score = 1 - F.exp(F.sum(doubt).over(Window.partitionBy("word", "kind")))
        gained = edges.join(patterns, "pattern").select("pattern", "kind", score.alias("score")).groupBy("pattern", "kind").agg(F.sum("score").alias("gained"))
        sized = patterns.join(sizes, "pattern").join(gained, ["pattern", "kind"], "left")
        trust = F.least(F.col("share") * (1 + F.coalesce("gained", F.lit(0.0)) / F.col("size")), F.lit(1.0))
        patterns = staged(sized.select("pattern", "side", "kind", "share", trust.alias("trust"), (trust - F.col("trust")).alias("moved")), "patterns")
        if (patterns.agg(F.max(F.abs("moved"))).first()[0] or 0) <= SETTLED:
            break
    else:
        raise RuntimeError(f"the scores of patterns still move after {MOST_TURNS} turns")
    beside = [F.sum(F.when((F.col("trust") >= TRUSTED) & (F.col("side") == side), F.col("times")).otherwise(0)) for side in ("before", "after")]
    values = edges.join(patterns, "pattern").groupBy("word", "kind")
    values = values.agg((1 - F.exp(F.sum(doubt))).alias("score"), F.max("trust").alias("best"), F.greatest(*beside).alias("beside"))
    sure = values.where((F.col("score") >= CERTAIN) & (F.col("best") >= TRUSTED))
    best = F.max_by(F.struct("kind", "beside"), F.struct("score", "kind"))
    return sure.groupBy("word").agg(best.alias("best")).select("word", "best.*")


def occurrences(docs: DataFrame, row: list[str], found: DataFrame) -> DataFrame:
    """``row`` and ``words`` of the documents that hold words of ``found``: which of a document's words they are, and their kind.

    Words without a digit count only if they mostly stand in trusted patterns.
    """
    words = split_words(F.lower(without_known_data(F.coalesce("text", F.lit("")))))
    each = docs.select(*row, F.posexplode_outer(words).alias("at", "value")).withColumn("word", F.xxhash64("value"))
    held = each.where("value != ''").join(found, "word").select(*row, "at", "word", "kind", "beside", F.col("value").rlike("[0-9]").alias("number"))
    held = staged(held, "occurrences")
    usual = held.groupBy("word").agg(F.count("*").alias("times"), F.first("beside").alias("beside"), F.first("number").alias("number"))
    usual = staged(usual.where("number or 2 * beside > times").select("word"), "found")
    return staged(held.join(usual, "word", "left_semi").groupBy(*row).agg(F.collect_list(F.struct("at", "kind")).alias("words")), "occurrences")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans, more`` for every row of ``docs`` (doc_id, text).

    ``spans`` are those of the fixed patterns and ``more`` those found by their
    context, both with ``start, kind, end`` in characters, end exclusive. A null
    or empty text has none. A text full of data takes little longer than its
    length asks for. Equal rows have equal spans, other columns are ignored, and
    an empty table gives an empty one.
    """
    docs, *row = addressed(docs)
    rows = staged(docs.select("doc_id", *row, base_spans(F.coalesce("text", F.lit(""))).alias("spans")), "personal_data")
    seeds = rows.select(F.explode("spans").alias("x")).select("x.value", "x.kind", "x.before", "x.after")
    found = occurrences(docs, row, staged(trusted_values(seeds, docs), "found"))
    words = bind(split_words(F.col("text")), lambda w: F.arrays_zip(w.alias("word"), sums_before(F.transform(w, lambda x: (F.length(x) + 1).cast("bigint"))).alias("start")))

    def span(x: F.Column, place: F.Column) -> F.Column:
        return F.struct(place["start"], F.concat(F.lit("context_"), x["kind"]).alias("kind"), (place["start"] + F.length(place["word"])).alias("end"))

    more = bind(words, lambda w: F.transform("words", lambda x: span(x, F.get(w, x["at"]))))
    more = docs.join(found, row).select(*row, F.array_sort(more).alias("more"))
    short = F.transform("spans", lambda x: F.struct(x["start"], x["kind"], x["end"]))
    none = F.array().cast("array<struct<start: bigint, kind: string, end: bigint>>")
    return rows.join(more, row, "left").select("doc_id", short.alias("spans"), F.coalesce("more", none).alias("more"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every row of the documents table."""
    found = find_personal_data(load_table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    order = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.transform(F.concat("spans", "more"), lambda x: F.struct(x["start"], F.coalesce(F.nullif(F.array_position(order, x["kind"]), F.lit(0)), F.lit(9)).alias("order"), x["kind"], x["end"]))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("spans")), 256).alias("base_sha256"), listed(F.array_sort(keyed)).alias("spans"))
