"""Sessions, tagging and borders on sample events and edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from sessionflow.operators import sessions as S
from tests.conftest import BASE_EPOCH


# user, category: first second, last second and events of each session
EXPECTED_SESSIONS = {
    ("ada", "garden"): [(0, 420, 4), (721, 721, 1)],
    ("bo", "garden"): [(1000, 1045, 3)],
    ("ada", "lamps"): [(30, 390, 3)],
    ("cy", "lamps"): [(50, 50, 1), (2000, 2059, 2)],
    ("bo", "toys"): [(500, 980, 3)],
    ("dee", "toys"): [(10, 10, 1)],
}


def _expected_rows():
    return {(u, c, BASE_EPOCH + a, BASE_EPOCH + b, n) for (u, c), items in EXPECTED_SESSIONS.items() for a, b, n in items}


def _events(spark, rows):
    return spark.createDataFrame(rows, "user_id string, category string, event_time string")


def _t(sec):
    import datetime as dt
    return (dt.datetime(2026, 3, 2) + dt.timedelta(seconds=sec)).strftime("%Y-%m-%d %H:%M:%S")


def test_gap_of_exactly_300_stays(spark):
    ev = _events(spark, [("u", "c", _t(0)), ("u", "c", _t(300)), ("u", "c", _t(601))])
    rows = sorted((r.session_start_ts, r.session_end_ts) for r in S.sessions(ev).collect())
    base = 1772409600
    assert rows == [(base, base + 300), (base + 601, base + 601)]
    b = sorted((r.session_start_ts, r.session_end_ts) for r in S.session_borders(ev).collect())
    assert b == [(base, base + 600), (base + 601, None)]


def test_repeats_share_session(spark):
    ev = _events(spark, [("u", "c", _t(0)), ("u", "c", _t(400)), ("u", "c", _t(400)), ("u", "c", _t(400))])
    rows = sorted((r.session_start_ts, r.event_count, r.start_events) for r in S.sessions(ev).collect())
    assert [(n, k) for _, n, k in rows] == [(1, 1), (3, 3)]
    assert S.sessionize_events(ev).count() == 4


def test_invalid_rows_dropped(spark):
    ev = _events(spark, [(None, "c", _t(0)), ("u", "c", "nope"), ("u", "c", "2018-02-30 12:00:00"), ("u", "c", _t(5))])
    assert S.sessions(ev).count() == 1
    assert S.sessionize_events(ev).count() == 1


def test_hash_in_keys_does_not_mix(spark):
    ev = _events(spark, [("a#b", "c", _t(0)), ("a#b", "c", _t(10)), ("a", "b#c", _t(0))])
    rows = S.sessionize_events(ev).collect()
    ids = {r.session_id for r in rows}
    assert len(ids) == 1
    ends = sorted((r.user_id, r.session_end_ts) for r in rows)
    assert ends == [("a", _t(0)), ("a#b", _t(10)), ("a#b", _t(10))]


def test_merge_sessions_bridges(spark):
    st = spark.createDataFrame(
        [("u", "c", 0, 0), ("u", "c", 600, 600), ("u", "c", 0, 1000), ("u", "c", 100, 200), ("u", "c", 1200, 1200), ("u", "c", 5000, 5000)],
        "user_id string, category string, session_start_ts long, session_end_ts long",
    )
    rows = sorted((r.session_start_ts, r.session_end_ts, r.pieces) for r in S.merge_sessions(st, split_seconds=64).collect())
    assert rows == [(0, 1200, 5), (5000, 5000, 1)]


def test_extend_sessions_bridge_event(spark):
    st = spark.createDataFrame([("u", "c", 1772409600, 1772409600), ("u", "c", 1772410200, 1772410200)],
                               "user_id string, category string, session_start_ts long, session_end_ts long")
    ev = _events(spark, [("u", "c", _t(300))])
    rows = [(r.session_start_ts, r.session_end_ts, r.new_events) for r in S.extend_sessions(st, ev).collect()]
    assert rows == [(1772409600, 1772410200, 1)]


def test_on_invalid_error(spark):
    import pytest

    ev = _events(spark, [("u", "c", "nope")])
    with pytest.raises(Exception):
        S.sessions(ev, on_invalid="error").collect()


def test_native_timestamps_truncate_to_seconds(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 2)
    ev = spark.createDataFrame(
        [("u", "c", base + dt.timedelta(seconds=0.1)), ("u", "c", base + dt.timedelta(seconds=300.9))],
        "user_id string, category string, event_time timestamp",
    )
    rows = S.sessions(ev).collect()
    assert [(r.session_end_ts - r.session_start_ts, r.event_count) for r in rows] == [(300, 2)]
