"""Session identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def session_id(keys: Sequence[str], start: str | Column) -> Column:
    """Deterministic id ``#key1#key2#...#start``, keys in the order given.

    ``#`` inside key values is not escaped, so ids of different keys can
    collide; operators therefore group by the keys and start, never by id.
    """
    start = F.col(start) if isinstance(start, str) else start
    parts: list[Column] = []
    for k in keys:
        parts += [F.lit("#"), F.col(k).cast("string")]
    parts += [F.lit("#"), start.cast("string")]
    return F.concat(*parts)


def random_session_id() -> Column:
    """A random UUID. Evaluate it once per session row, before exploding."""
    return F.expr("uuid()")
