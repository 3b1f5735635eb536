"""Building blocks for the DuckDB SQL that states what a job returns.

The SQL is written for DuckDB over the same tables (registered as views
under their table names). It uses a formulation different from the Spark
side on purpose: sessions are numbered by a running sum of "new session"
flags over each key's time order, where the Spark side fuses bucketed
intervals. Tests run both and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

STRICT_TIME_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def epoch_sql(col: str) -> str:
    """Epoch second of a strict ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{STRICT_TIME_REGEX}') "
        f"THEN CAST(epoch(try_strptime({col}, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END"
    )


def valid_sql(table: str, keys: Sequence[str], extra: str = "") -> str:
    """Rows of ``table`` with non-null keys and a strict time, plus ``event_ts``."""
    conds = " AND ".join([f"{k} IS NOT NULL" for k in keys] + ["event_ts IS NOT NULL"])
    return (
        f"(SELECT * FROM (SELECT *{extra}, {epoch_sql('event_time')} AS event_ts FROM {table}) "
        f"WHERE {conds})"
    )


def numbered_sql(table: str, keys: Sequence[str], gap: int = 300) -> str:
    """Valid rows with ``sn``, their session number within the key."""
    part = ", ".join(keys)
    return f"""(SELECT *, sum(CASE WHEN prev_gap IS NULL OR prev_gap > {gap} THEN 1 ELSE 0 END)
           OVER (PARTITION BY {part} ORDER BY event_ts) AS sn
    FROM (SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY {part} ORDER BY event_ts) AS prev_gap
          FROM {valid_sql(table, keys)}))"""


def sessions_sql(table: str, keys: Sequence[str], gap: int = 300) -> str:
    """One row per session: keys, start, end, event_count, session_id."""
    part = ", ".join(keys)
    ident = " || ".join([f"'#' || {k}" for k in keys]) + " || '#' || CAST(min(event_ts) AS VARCHAR)"
    return f"""(SELECT {part}, min(event_ts) AS session_start_ts, max(event_ts) AS session_end_ts,
           count(*) AS event_count, {ident} AS session_id, sn
    FROM {numbered_sql(table, keys, gap)} GROUP BY {part}, sn)"""


def tagged_sql(table: str, keys: Sequence[str], gap: int = 300) -> str:
    """Each valid row with its session's start and end (epoch seconds)."""
    part = ", ".join(keys)
    return f"""(SELECT *, min(event_ts) OVER (PARTITION BY {part}, sn) AS s_start,
           max(event_ts) OVER (PARTITION BY {part}, sn) AS s_end
    FROM {numbered_sql(table, keys, gap)})"""


def fmt_sql(col: str) -> str:
    """Epoch second to ``yyyy-MM-dd HH:mm:ss`` text (UTC)."""
    return f"strftime(make_timestamp(CAST({col} AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')"


def lower_median_sql(value: str) -> str:
    """Exact lower median aggregate."""
    return f"CAST(quantile_disc({value}, 0.5) AS BIGINT)"


def merged_sql(intervals: str, keys: Sequence[str], gap: int = 300) -> str:
    """Fused intervals: ``intervals`` has keys, s, e and a weight column w.

    A new session starts where the start is more than ``gap`` after the
    greatest end of all intervals ordered before it.
    """
    part = ", ".join(keys)
    ident = " || ".join([f"'#' || {k}" for k in keys]) + " || '#' || CAST(min(s) AS VARCHAR)"
    return f"""(SELECT {part}, min(s) AS session_start_ts, max(e) AS session_end_ts, sum(w) AS w,
           count(*) AS pieces, {ident} AS session_id
    FROM (SELECT *, sum(CASE WHEN prev_end IS NULL OR s - prev_end > {gap} THEN 1 ELSE 0 END)
                 OVER (PARTITION BY {part} ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
          FROM (SELECT *, max(e) OVER (PARTITION BY {part} ORDER BY s, e
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
                FROM {intervals}))
    GROUP BY {part}, sn)"""
