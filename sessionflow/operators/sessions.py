"""Sessionization: cutting key timelines into sessions at idle gaps.

A session of a key starts at the key's first event and again after any idle
gap longer than ``gap_seconds``; a gap of exactly ``gap_seconds`` stays in
the session. Events in the same second share a session and repeats are kept.
Start and end are the first and last event's epoch second.

**How the work is spread.** A plain ``Window.partitionBy(keys)`` sorts all of
a key's events in one task, and one crawler key can hold a large share of all
rows. Instead, every operator here goes through :func:`fuse_intervals`:

1. events are first reduced to distinct ``(keys, second)`` rows with counts
   (a map-side partial aggregate, spread by second);
2. each key's timeline is cut into fixed buckets of ``split_seconds`` and the
   gap rule runs inside each ``(keys, bucket)`` window, which holds at most
   ``split_seconds`` distinct seconds whatever the data volume;
3. the pieces are fused per key in a second window. A key has at most one
   session per ``gap_seconds`` of its time span plus one piece per bucket,
   so that window is bounded by the time span, not by the key's share of
   the data.

Intervals that are longer than a bucket (stored sessions) are clipped into
per-bucket segments that touch at bucket edges, so the same two steps fuse
them exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions import (
    format_session_time,
    random_session_id,
    session_id,
    to_epoch_seconds,
)
from sessionflow.sources.tables import shared_dir

DEFAULT_KEYS = ("user_id", "category")
PRODUCT_KEYS = ("user_id", "category", "product")
GAP_SECONDS = 300
SPLIT_SECONDS = 3600

# Internal column names; prefixed so they never clash with user columns.
_S, _E, _B, _P, _PE, _NEW, _FS = ("_sf_s", "_sf_e", "_sf_b", "_sf_p", "_sf_pe", "_sf_new", "_sf_fs")


def _keys(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _bucket(c: str | Column, split_seconds: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(split_seconds)).cast("long")


# --------------------------------------------------------------------------
# Validity
# --------------------------------------------------------------------------


def with_event_seconds(df: DataFrame, time_col: str = "event_time", ts_col: str = "event_ts") -> DataFrame:
    """Add ``ts_col``, the epoch second of ``time_col`` (null when unreadable)."""
    dtype = df.schema[time_col].dataType.simpleString()
    return df.withColumn(ts_col, to_epoch_seconds(time_col, dtype))


def valid_events(
    df: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = "event_time",
    ts_col: str = "event_ts",
    on_invalid: str = "drop",
) -> DataFrame:
    """Rows that can be sessionized, with their epoch second in ``ts_col``.

    A row is valid when every key is non-null and its time is readable.
    ``on_invalid="drop"`` leaves other rows out; ``"error"`` fails the job on
    the first one instead.
    """
    out = df if ts_col in df.columns else with_event_seconds(df, time_col, ts_col)
    ok = F.col(ts_col).isNotNull()
    for k in _keys(keys):
        ok = ok & F.col(k).isNotNull()
    if on_invalid == "drop":
        return out.where(ok)
    if on_invalid == "error":
        msg = F.lit(f"invalid event: null key in {list(keys)} or unreadable {time_col}")
        return out.withColumn(ts_col, F.when(ok, F.col(ts_col)).otherwise(F.raise_error(msg)))
    raise ValueError(f"on_invalid must be 'drop' or 'error', not {on_invalid!r}")


# --------------------------------------------------------------------------
# The core: fusing intervals within gap_seconds, spread by time bucket
# --------------------------------------------------------------------------


def fuse_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int = GAP_SECONDS,
    split_seconds: int = SPLIT_SECONDS,
    sums: Sequence[str] = (),
    start_sums: Sequence[str] = (),
    points: bool = False,
) -> DataFrame:
    """Fuse, per key, intervals that overlap or lie at most ``gap_seconds`` apart.

    Intervals are joined transitively when one starts at most ``gap_seconds``
    after the greatest end among the intervals starting no later. Returns one
    row per fused session: the keys, ``session_start_ts`` (least start),
    ``session_end_ts`` (greatest end), each column of ``sums`` summed over its
    intervals and each column of ``start_sums`` summed over the intervals that
    start at the session start. ``points=True`` promises start == end, which
    skips the clipping step (the caller has already made the points distinct).
    """
    if gap_seconds < 0 or split_seconds <= 0:
        raise ValueError("gap_seconds must be >= 0 and split_seconds > 0")
    k = _keys(keys)
    measures = list(sums) + list(start_sums)
    iv = intervals.select(
        *k, F.col(start_col).cast("long").alias(_S), F.col(end_col).cast("long").alias(_E), *measures
    )
    if points:
        seg = iv.withColumn(_B, _bucket(_S, split_seconds))
    else:
        # Identical intervals (repeated rows) collapse map-side first, so a
        # group of copies never lands whole in one window.
        iv = iv.groupBy(*k, _S, _E).agg(*[F.sum(m).alias(m) for m in measures]) if measures else iv.distinct()
        first_b = _bucket(_S, split_seconds)
        seg = iv.withColumn("_sf_b0", first_b).withColumn(
            _B, F.explode(F.sequence(first_b, _bucket(_E, split_seconds)))
        )
        lo = F.col(_B) * split_seconds
        seg = seg.withColumn(_S, F.greatest(F.col(_S), lo)).withColumn(
            _E, F.least(F.col(_E), lo + split_seconds)
        )
        # Count each interval once: on the segment holding its real start.
        for m in measures:
            seg = seg.withColumn(m, F.when(F.col(_B) == F.col("_sf_b0"), F.col(m)).otherwise(F.lit(0)))
        seg = seg.drop("_sf_b0")

    # Step 1: the gap rule inside each (keys, bucket).
    w = Window.partitionBy(*k, _B).orderBy(_S)
    prev_end = F.max(_E).over(w.rowsBetween(Window.unboundedPreceding, -1))
    seg = seg.withColumn(_NEW, prev_end.isNull() | (F.col(_S) - prev_end > gap_seconds))
    seg = seg.withColumn(
        _P, F.max(F.when(F.col(_NEW), F.col(_S))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    pieces = seg.groupBy(*k, _B, _P).agg(
        F.max(_E).alias(_PE),
        *[F.sum(m).alias(m) for m in sums],
        *[F.coalesce(F.sum(F.when(F.col(_S) == F.col(_P), F.col(m))), F.lit(0)).alias(m) for m in start_sums],
    )

    # Step 2: fuse the pieces of a key across buckets. A key has at most one
    # session per gap of its time span plus one piece per bucket, so this
    # window is bounded by time, not by the key's share of the rows.
    wk = Window.partitionBy(*k).orderBy(_P)
    prev_end = F.max(_PE).over(wk.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn(_NEW, prev_end.isNull() | (F.col(_P) - prev_end > gap_seconds))
    pieces = pieces.withColumn(
        _FS, F.max(F.when(F.col(_NEW), F.col(_P))).over(wk.rowsBetween(Window.unboundedPreceding, 0))
    )
    fused = pieces.groupBy(*k, _FS).agg(
        F.max(_PE).alias("session_end_ts"),
        *[F.sum(m).alias(m) for m in sums],
        *[F.sum(F.when(F.col(_P) == F.col(_FS), F.col(m)).otherwise(F.lit(0))).alias(m) for m in start_sums],
    ).withColumnRenamed(_FS, "session_start_ts")
    return fused.select(*k, "session_start_ts", "session_end_ts", *measures)


# --------------------------------------------------------------------------
# Sessions from events
# --------------------------------------------------------------------------


def event_seconds(ev: DataFrame, keys: Sequence[str], ts_col: str = "event_ts") -> DataFrame:
    """Distinct ``(keys, second)`` of valid events with ``events``, the rows in it."""
    return ev.groupBy(*_keys(keys), ts_col).agg(F.count(F.lit(1)).alias("events"))


def sessions_from_valid(
    ev: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    gap_seconds: int = GAP_SECONDS,
    ts_col: str = "event_ts",
    split_seconds: int = SPLIT_SECONDS,
) -> DataFrame:
    """Sessions of already-validated events (``ts_col`` holds epoch seconds).

    Columns: keys, ``session_start_ts``, ``session_end_ts``, ``event_count``
    (rows, repeats counted) and ``start_events`` (rows in the first second).
    """
    k = _keys(keys)
    sec = event_seconds(ev, k, ts_col)
    iv = sec.select(
        *k,
        F.col(ts_col).alias("_sf_t"),
        F.col("events").alias("event_count"),
        F.col("events").alias("start_events"),
    )
    return fuse_intervals(
        iv, k, "_sf_t", "_sf_t", gap_seconds, split_seconds,
        sums=["event_count"], start_sums=["start_events"], points=True,
    )


def sessions(
    events: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    gap_seconds: int = GAP_SECONDS,
    time_col: str = "event_time",
    split_seconds: int = SPLIT_SECONDS,
    on_invalid: str = "drop",
) -> DataFrame:
    """One row per session with its id, first and last event second and size.

    Columns: ``session_id``, keys, ``session_start_ts``, ``session_end_ts``
    (epoch seconds), ``event_count`` and ``start_events``.
    """
    k = _keys(keys)
    ev = valid_events(events, k, time_col, on_invalid=on_invalid)
    s = sessions_from_valid(ev, k, gap_seconds, "event_ts", split_seconds)
    return s.select(
        session_id(k, "session_start_ts").alias("session_id"),
        *k, "session_start_ts", "session_end_ts", "event_count", "start_events",
    )


def session_starts(
    events: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    gap_seconds: int = GAP_SECONDS,
    time_col: str = "event_time",
) -> DataFrame:
    """The second each session begins, with the valid rows in that second."""
    s = sessions(events, keys, gap_seconds, time_col)
    return s.select(*_keys(keys), "session_start_ts", "start_events")


# --------------------------------------------------------------------------
# Tagging events with sessions: a range join kept bounded by time buckets
# --------------------------------------------------------------------------


def assign_sessions(
    events: DataFrame,
    session_table: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    ts_col: str = "event_ts",
    start_col: str = "session_start_ts",
    end_col: str = "session_end_ts",
    split_seconds: int = SPLIT_SECONDS,
    open_ended: bool = False,
) -> DataFrame:
    """Pair each event with every session of equal keys whose interval holds it.

    ``start <= ts <= end``. With ``open_ended=True`` a null end is open (as in
    a border table); otherwise rows with a null end match nothing. The range join runs as an
    equi-join on ``(keys, time bucket)``: each session is listed once per
    bucket it touches, so an event meets only the few sessions near its
    bucket instead of every session of its key. Sessions with an open end are
    matched by keys alone (there is at most one per key in a border table).
    Columns of both sides are kept; session columns must not repeat event
    columns other than the keys.
    """
    k = _keys(keys)
    closed = session_table.where(F.col(end_col).isNotNull())
    sb = closed.withColumn(
        _B, F.explode(F.sequence(_bucket(start_col, split_seconds), _bucket(end_col, split_seconds)))
    )
    eb = events.withColumn(_B, _bucket(ts_col, split_seconds))
    inside = (F.col(ts_col) >= F.col(start_col)) & (F.col(ts_col) <= F.col(end_col))
    hit_closed = eb.join(sb, on=[*k, _B], how="inner").where(inside).drop(_B)
    if not open_ended:
        return hit_closed
    opened = session_table.where(F.col(end_col).isNull())
    hit_open = events.join(opened, on=k, how="inner").where(F.col(ts_col) >= F.col(start_col))
    return hit_closed.unionByName(hit_open)


def _tag_with_sessions(
    events: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    time_col: str,
    split_seconds: int,
    on_invalid: str,
    random_ids: bool,
) -> DataFrame:
    k = _keys(keys)
    cols = events.columns
    ev = valid_events(events, k, time_col, "_sf_t", on_invalid)
    s = sessions_from_valid(ev, k, gap_seconds, "_sf_t", split_seconds)
    # Ids and texts are made once per session, before the join, not per event.
    ident = random_session_id() if random_ids else session_id(k, "session_start_ts")
    s = s.select(
        *k,
        F.col("session_start_ts").alias("_sf_ss"),
        F.col("session_end_ts").alias("_sf_se"),
        ident.alias("session_id"),
        format_session_time("session_start_ts").alias("_sf_ss_text"),
        format_session_time("session_end_ts").alias("_sf_se_text"),
    )
    if random_ids:
        # Freeze the drawn ids: a recomputation after a lost executor must
        # not give the same session a second id.
        shared_dir(events.sparkSession)
        s = s.checkpoint(eager=True)
    tagged = assign_sessions(ev, s, k, "_sf_t", "_sf_ss", "_sf_se", split_seconds)
    return tagged.select(
        *cols,
        "session_id",
        F.col("_sf_ss_text").alias("session_start_ts"),
        F.col("_sf_se_text").alias("session_end_ts"),
    )


def sessionize_events(
    events: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    gap_seconds: int = GAP_SECONDS,
    time_col: str = "event_time",
    split_seconds: int = SPLIT_SECONDS,
    on_invalid: str = "drop",
) -> DataFrame:
    """Every valid event with its session's id, start and end as text.

    All input columns pass through, then ``session_id`` (``#k1#k2#start``),
    ``session_start_ts`` and ``session_end_ts`` as ``yyyy-MM-dd HH:mm:ss``.
    Sessions are built from distinct seconds (:func:`fuse_intervals`) and
    the events are tagged through the bucketed range join.
    """
    return _tag_with_sessions(events, keys, gap_seconds, time_col, split_seconds, on_invalid, False)


def sessionize_events_agg(
    events: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    gap_seconds: int = GAP_SECONDS,
    time_col: str = "event_time",
    split_seconds: int = SPLIT_SECONDS,
    on_invalid: str = "drop",
) -> DataFrame:
    """The same tagging as :func:`sessionize_events`, with a random id per session.

    Each session row draws one UUID, so every event of a session carries the
    same id and no two sessions share one. Ids change between runs. The
    session rows are checkpointed to the shared folder before the join.
    """
    return _tag_with_sessions(events, keys, gap_seconds, time_col, split_seconds, on_invalid, True)


# --------------------------------------------------------------------------
# Borders, gaps and per-event views
# --------------------------------------------------------------------------


def next_session_border(
    session_table: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    start_col: str = "session_start_ts",
    out_col: str = "session_border_ts",
) -> DataFrame:
    """Add ``out_col``: the key's next session start minus one second, or null.

    Sessions of a key are more than a gap apart, so a key has at most one
    per gap of its time span; this window is bounded by time, not data.
    """
    w = Window.partitionBy(*_keys(keys)).orderBy(start_col)
    return session_table.withColumn(out_col, F.lead(start_col).over(w) - 1)


def session_borders(
    events: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    gap_seconds: int = GAP_SECONDS,
    time_col: str = "event_time",
    split_seconds: int = SPLIT_SECONDS,
    on_invalid: str = "drop",
) -> DataFrame:
    """Tile each key's timeline: a session runs to one second before the next.

    Columns: ``session_id``, keys, ``session_start_ts`` and ``session_end_ts``
    = next session's start - 1, null for the key's last session.
    """
    k = _keys(keys)
    ev = valid_events(events, k, time_col, on_invalid=on_invalid)
    s = sessions_from_valid(ev, k, gap_seconds, "event_ts", split_seconds).select(*k, "session_start_ts")
    s = next_session_border(s, k)
    return s.select(
        session_id(k, "session_start_ts").alias("session_id"),
        *k,
        "session_start_ts",
        F.col("session_border_ts").alias("session_end_ts"),
    )


def event_gaps(
    events: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = "event_time",
    split_seconds: int = SPLIT_SECONDS,
    on_invalid: str = "drop",
) -> DataFrame:
    """Each valid event with ``event_ts`` and its idle gap, ``gap_seconds``.

    The gap is the distance to the latest earlier-or-equal event of the key:
    null in the key's first second, 0 when the second holds other rows too,
    else the distance to the previous second with events. Computed on
    distinct seconds (bucketed like sessions) and joined back on
    ``(keys, second)``.
    """
    k = _keys(keys)
    ev = valid_events(events, k, time_col, on_invalid=on_invalid)
    sec = event_seconds(ev, k).withColumn(_B, _bucket("event_ts", split_seconds))
    w = Window.partitionBy(*k, _B).orderBy("event_ts")
    sec = sec.withColumn("_sf_prev", F.lag("event_ts").over(w))
    lasts = sec.groupBy(*k, _B).agg(F.max("event_ts").alias("_sf_last"))
    lasts = lasts.withColumn(
        "_sf_prev_last", F.lag("_sf_last").over(Window.partitionBy(*k).orderBy(_B))
    ).drop("_sf_last")
    sec = sec.join(lasts, on=[*k, _B], how="inner")
    prev = F.coalesce("_sf_prev", "_sf_prev_last")
    gap = (
        F.when(prev.isNull(), F.lit(None).cast("long"))
        .when(F.col("events") > 1, F.lit(0).cast("long"))
        .otherwise(F.col("event_ts") - prev)
    )
    sec = sec.select(*k, "event_ts", gap.alias("gap_seconds"))
    return ev.join(sec, on=[*k, "event_ts"], how="inner").select(*events.columns, "event_ts", "gap_seconds")


def session_event_lists(
    events: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    gap_seconds: int = GAP_SECONDS,
    time_col: str = "event_time",
    members: Sequence[str] = ("product", "event_time", "event_type"),
    split_seconds: int = SPLIT_SECONDS,
) -> DataFrame:
    """Each session as one row holding the list of its member events.

    The list is built by ``collect_list`` with map-side partial lists; one
    session's list is one value, so its size is that session's size.
    """
    k = _keys(keys)
    ev = valid_events(events, k, time_col, "_sf_t")
    s = sessions_from_valid(ev, k, gap_seconds, "_sf_t", split_seconds).select(
        *k, F.col("session_start_ts").alias("_sf_ss"), F.col("session_end_ts").alias("_sf_se")
    )
    tagged = assign_sessions(ev, s, k, "_sf_t", "_sf_ss", "_sf_se", split_seconds)
    lists = tagged.groupBy(*k, "_sf_ss", "_sf_se").agg(
        F.collect_list(F.struct(*[F.col(m) for m in members])).alias("events")
    )
    return lists.select(
        session_id(k, "_sf_ss").alias("session_id"),
        *k,
        F.col("_sf_ss").alias("session_start_ts"),
        F.col("_sf_se").alias("session_end_ts"),
        "events",
    )


def session_bounds(
    tagged: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    ts_col: str = "event_ts",
    start_col: str = "session_start_ts",
) -> DataFrame:
    """Collapse session-tagged events to one row per keys and session id.

    Columns: keys, ``session_id``, ``session_start_ts`` (least start among
    the rows), ``first_event_ts``, ``last_event_ts`` and ``pairs`` (rows).
    A plain aggregate: partial results combine map-side.
    """
    return tagged.groupBy(*_keys(keys), "session_id").agg(
        F.min(start_col).alias("session_start_ts"),
        F.min(ts_col).alias("first_event_ts"),
        F.max(ts_col).alias("last_event_ts"),
        F.count(F.lit(1)).alias("pairs"),
    )


def session_end_per_event(
    tagged: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    ts_col: str = "event_ts",
    start_col: str = "session_start_ts",
    out_col: str = "session_end_ts",
) -> DataFrame:
    """Put each session's last event second on every one of its rows.

    Sessions are told apart by keys and start (never by id alone, since ids
    can collide). The end is a partial aggregate per session joined back on
    the same columns, so a very long session is never sorted in one task.
    """
    k = [*_keys(keys), start_col]
    ends = tagged.groupBy(*k).agg(F.max(ts_col).alias(out_col))
    return tagged.join(ends, on=k, how="inner")


def explode_sessions(session_lists: DataFrame, events_col: str = "events") -> DataFrame:
    """One row per member event of session rows that carry an event list."""
    others = [c for c in session_lists.columns if c != events_col]
    return session_lists.select(*others, F.inline(events_col))


# --------------------------------------------------------------------------
# Stored session tables
# --------------------------------------------------------------------------


def merge_sessions(
    session_table: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    gap_seconds: int = GAP_SECONDS,
    start_col: str = "session_start_ts",
    end_col: str = "session_end_ts",
    split_seconds: int = SPLIT_SECONDS,
) -> DataFrame:
    """Fuse partial sessions that overlap or lie within ``gap_seconds``.

    Columns: ``session_id``, keys, start, end and ``pieces``, the input rows
    fused into each session (repeats counted).
    """
    k = _keys(keys)
    iv = session_table.where(
        F.col(start_col).isNotNull() & F.col(end_col).isNotNull()
    ).select(*k, start_col, end_col, F.lit(1).cast("long").alias("pieces"))
    out = fuse_intervals(iv, k, start_col, end_col, gap_seconds, split_seconds, sums=["pieces"])
    return out.select(
        session_id(k, "session_start_ts").alias("session_id"),
        *k, "session_start_ts", "session_end_ts", "pieces",
    )


def extend_sessions(
    session_table: DataFrame,
    new_events: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    gap_seconds: int = GAP_SECONDS,
    time_col: str = "event_time",
    start_col: str = "session_start_ts",
    end_col: str = "session_end_ts",
    split_seconds: int = SPLIT_SECONDS,
) -> DataFrame:
    """Fold new events, in any order, into stored sessions.

    Each valid event is the interval ``[t, t]``; events near a session widen
    it, events that bridge two sessions fuse them, and others open new
    sessions. Columns: ``session_id``, keys, start, end and ``new_events``,
    the new rows inside each session.
    """
    k = _keys(keys)
    ev = valid_events(new_events, k, time_col)
    pts = event_seconds(ev, k).select(
        *k, F.col("event_ts").alias("_sf_s"), F.col("event_ts").alias("_sf_e"),
        F.col("events").alias("new_events"),
    )
    stored = session_table.where(
        F.col(start_col).isNotNull() & F.col(end_col).isNotNull()
    ).select(*k, F.col(start_col).alias("_sf_s"), F.col(end_col).alias("_sf_e"),
             F.lit(0).cast("long").alias("new_events"))
    out = fuse_intervals(
        stored.unionByName(pts), k, "_sf_s", "_sf_e", gap_seconds, split_seconds, sums=["new_events"]
    )
    return out.select(
        session_id(k, "session_start_ts").alias("session_id"),
        *k, "session_start_ts", "session_end_ts", "new_events",
    )
