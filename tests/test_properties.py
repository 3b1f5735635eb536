"""Sessions against a brute-force model on random inputs.

Properties: valid rows are conserved, input order and bucketing do not
matter, tagging agrees with the session table, and folding any split of the
events into the sessions of the rest equals sessionizing all of them.
"""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from sessionflow.operators import sessions as S

BASE = dt.datetime(2026, 3, 2)
BASE_EPOCH = 1772409600


def brute_sessions(rows, gap=300):
    """(user, category) -> sorted [(start, end, events)] by a plain scan."""
    by_key = {}
    for u, c, t in rows:
        by_key.setdefault((u, c), []).append(t)
    out = {}
    for key, ts in by_key.items():
        ts.sort()
        cur = [ts[0], ts[0], 1]
        items = []
        for t in ts[1:]:
            if t - cur[1] > gap:
                items.append(tuple(cur))
                cur = [t, t, 1]
            else:
                cur[1] = t
                cur[2] += 1
        items.append(tuple(cur))
        out[key] = items
    return out


def _df(spark, rows):
    data = [(u, c, (BASE + dt.timedelta(seconds=t)).strftime("%Y-%m-%d %H:%M:%S")) for u, c, t in rows]
    random.Random(len(data)).shuffle(data)
    return spark.createDataFrame(data, "user_id string, category string, event_time string")


def _as_map(rows):
    out = {}
    for r in rows:
        out.setdefault((r.user_id, r.category), []).append(
            (r.session_start_ts - BASE_EPOCH, r.session_end_ts - BASE_EPOCH, r.event_count)
        )
    return {k: sorted(v) for k, v in out.items()}


events = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "u#3"]), st.sampled_from(["c", "c#", "C"]),
              st.one_of(st.integers(0, 4000), st.sampled_from([0, 300, 600, 601, 3599, 3600, 3900]))),
    min_size=1, max_size=60,
)


@settings(max_examples=12, deadline=None)
@given(events, st.sampled_from([1, 97, 600, 3600]))
def test_sessions_equal_brute_force(spark, rows, split):
    got = _as_map(S.sessions(_df(spark, rows), split_seconds=split).collect())
    assert got == brute_sessions(rows)


@settings(max_examples=8, deadline=None)
@given(events)
def test_tagging_conserves_rows_and_agrees(spark, rows):
    tagged = S.sessionize_events(_df(spark, rows), split_seconds=700).collect()
    assert len(tagged) == len(rows)
    want = brute_sessions(rows)
    def fmt(s):
        return (BASE + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")

    spans = {(k, fmt(a), fmt(b)) for k, items in want.items() for a, b, _ in items}
    got = {((r.user_id, r.category), r.session_start_ts, r.session_end_ts) for r in tagged}
    assert got == spans


@settings(max_examples=8, deadline=None)
@given(events, st.floats(0, 1))
def test_extending_a_split_equals_whole(spark, rows, share):
    cut = int(len(rows) * share)
    first, rest = rows[:cut], rows[cut:]
    whole = brute_sessions(rows)
    if first:
        stored = S.sessions(_df(spark, first), split_seconds=500)
    else:
        stored = spark.createDataFrame([], "user_id string, category string, session_start_ts long, session_end_ts long")
    ext = S.extend_sessions(stored, _df(spark, rest) if rest else _df(spark, first), split_seconds=500).collect()
    got = {}
    for r in ext:
        got.setdefault((r.user_id, r.category), []).append((r.session_start_ts - BASE_EPOCH, r.session_end_ts - BASE_EPOCH))
    assert {k: sorted(v) for k, v in got.items()} == {k: [(a, b) for a, b, _ in v] for k, v in whole.items()}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(0, 900)), min_size=1, max_size=40),
       st.sampled_from([50, 300, 7200]))
def test_merge_intervals_brute_force(spark, spans, split):
    iv = [(s, s + d) for s, d in spans]
    df = spark.createDataFrame([("u", "c", a, b) for a, b in iv],
                               "user_id string, category string, session_start_ts long, session_end_ts long")
    got = sorted((r.session_start_ts, r.session_end_ts, r.pieces) for r in S.merge_sessions(df, split_seconds=split).collect())
    want = []
    for a, b in sorted(iv):
        if want and a - want[-1][1] <= 300:
            want[-1] = [want[-1][0], max(want[-1][1], b), want[-1][2] + 1]
        else:
            want.append([a, b, 1])
    assert got == [tuple(w) for w in want]
