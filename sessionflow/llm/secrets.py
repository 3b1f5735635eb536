"""Find secrets with a trigram index that spares most texts the regular expressions.

From each rule's expression follows which strings a match must hold, and so a
Boolean query over trigrams. Every block of documents gets an inverted index
from trigram to documents. A rule's expression then runs over the documents
that satisfy its query; a rule without mandatory trigrams runs over all.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import words as W
from sessionflow.llm.annotate import annotate
from sessionflow.sources.tables import load_table


class Rule(NamedTuple):
    kind: str
    pattern: str
    least: int = 0  #: characters that the match, or the group below, must have
    group: int = 0


#: Rules in the order in which spans that start together are listed. Letters of patterns with (?i) match in either case.
RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("github", r"(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,})"),
    Rule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("sendgrid", r"SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    Rule("npm", r"npm_[A-Za-z0-9]{36}"),
    Rule("pypi", r"pypi-[A-Za-z0-9_-]{50,}"),
    Rule("hugging_face", r"hf_[A-Za-z]{34}"),
    Rule("shopify", r"shp(?:at|ca|pa|ss)_[0-9a-fA-F]{32}"),
    Rule("bearer", r"(?i)authorization: *bearer +[A-Za-z0-9._~+/-]{16,}"),
    Rule("url_password", r"://[^\s/:@]{1,99}:[^\s/:@]{3,99}@"),
]

BASE = ("assign", "access", "hex")

#: A rule whose expression has more alternatives than this scans fully.
MOST_ALTERNATIVES = 64

SPANS = "array<struct<start: bigint, kind: string, end: bigint>>"


def trigram_query(pattern: str) -> list[set[bytes]] | None:
    """Sets of lower-case trigrams, of which any match holds at least one set whole; None if there is no such query."""

    def cut(way: tuple[str, ...]) -> tuple[str, ...]:
        return (*way, "") if way[-1] else way

    def follow(items, ways: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        """``ways`` are the strings that a match must hold so far; the last of each still grows."""
        for kind, value in items:
            if kind is op.LITERAL:
                ways = [(*w[:-1], w[-1] + chr(value)) for w in ways]
            elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL and chr(c).isalnum() for k, c in value):
                ways = [(*w[:-1], w[-1] + chr(c)) for w in ways for _, c in value]
            elif kind is op.SUBPATTERN:
                ways = follow(value[3], ways)
            elif kind is op.BRANCH:
                ways = [x for branch in value[1] for x in follow(branch, ways)]
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                ways = ways + follow(value[2], ways)
            elif kind is op.MAX_REPEAT and value[0] >= 1:
                ways = [cut(w) for w in follow(value[2], ways)]
            elif kind not in (op.AT, op.ASSERT, op.ASSERT_NOT):
                ways = [cut(w) for w in ways]
            ways = list(dict.fromkeys(ways))
            if len(ways) > MOST_ALTERNATIVES:
                return [("",)]
        return ways

    sets = [{s[i : i + 3].lower().encode() for s in way for i in range(len(s) - 2)} for way in follow(_parser.parse(pattern), [("",)])]
    return sets if all(sets) else None


class TrigramIndex:
    """For every trigram of a block, the documents that hold it; letters A to Z count as lower case."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        low = W.LOWER[data].astype(np.uint64)
        row = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
        codes = (low[:-2] << np.uint64(16) | low[1:-1] << np.uint64(8) | low[2:]) << np.uint64(12) | row[:-2]
        codes = codes[row[:-2] == row[2:]]
        codes.sort()
        self.codes = codes[np.concatenate([[True], codes[1:] != codes[:-1]])] if len(codes) else codes
        self.size = len(offsets) - 1

    def postings(self, trigram: bytes) -> np.ndarray:
        code = int.from_bytes(trigram, "big") << 12
        low, high = np.searchsorted(self.codes, np.array([code, code + 4096], np.uint64))
        return (self.codes[low:high] & np.uint64(4095)).astype(np.int64)

    def search(self, query: list[set[bytes]] | None) -> np.ndarray:
        """The documents that satisfy a query of ``trigram_query``."""
        found = np.zeros(self.size, bool) if query is not None else np.ones(self.size, bool)
        for trigrams in query or ():
            held = np.ones(self.size, bool)
            for trigram in trigrams:
                here = np.zeros(self.size, bool)
                here[self.postings(trigram)] = True
                held &= here
            found |= held
        return np.flatnonzero(found)


def secret_finder(rules: list[Rule]) -> Callable[[pa.Array], pa.Array]:
    """A function that gives the ``SPANS`` of each text, ordered by start and then as the rules are."""

    def find(text: pa.Array) -> pa.Array:
        data, offsets = W.text_bytes(text)
        index, raw = TrigramIndex(data, offsets), data.tobytes()
        out: list[list] = [[] for _ in range(len(text))]
        for order, rule in enumerate(rules):
            expression = re.compile(rule.pattern.encode())
            for row in index.search(trigram_query(rule.pattern)):
                for match in expression.finditer(raw[offsets[row] : offsets[row + 1]]):
                    if len(match[rule.group]) >= rule.least:
                        out[row].append((match.start(), order, match.end()))
        for row, spans in enumerate(out):
            if spans:
                here = data[offsets[row] : offsets[row + 1]]
                place = np.concatenate([[0], np.cumsum((here & 0xC0) != 0x80)])  # characters before each byte
                out[row] = [{"start": int(place[a]), "kind": rules[i].kind, "end": int(place[b])} for a, i, b in sorted(spans)]
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])))

    return find


def find_secrets(docs: DataFrame, keep: list[str], name: str = "secrets", rules: list[Rule] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the ``SPANS`` of secrets in ``text``, in characters, end exclusive.

    Each rule's matches are the leftmost that don't overlap; those too short
    are dropped. Spans of different rules may overlap. A null or empty text has
    none, equal rows have equal spans, and an empty table stays empty.
    """
    return annotate(docs, secret_finder(rules or RULES), name, SPANS, keep)


def span_list(spans: F.Column) -> F.Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every row of the documents table."""
    found = find_secrets(load_table(spark, data_dir, "documents"), ["doc_id"])
    kinds = F.transform("secrets", lambda x: x["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in BASE]
    base = F.filter("secrets", lambda x: x["kind"].isin(*BASE))
    return found.select("doc_id", *count, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
