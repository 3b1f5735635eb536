"""Streaming sessions equal batch sessions over on-time rows, across a restart."""

from __future__ import annotations

import datetime as dt
import re

from sessionflow.operators import sessions as S
from sessionflow.streaming import sessions as ST

BASE = dt.datetime(2026, 3, 2)


def _row(user, sec, recv_delay, cat="c"):
    t = BASE + dt.timedelta(seconds=sec)
    return (cat, "p", user, t.strftime("%Y-%m-%d %H:%M:%S"), "view", t + dt.timedelta(seconds=recv_delay))


def _land(spark, path, rows, stamp):
    """Append one file and stamp it with ``stamp`` (ms), so files are taken in landing order."""
    spark.createDataFrame(rows, ST.SHOP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        fresh = st.getModificationTime() > 1_500_000_000_000  # not stamped yet
        if name.endswith(".parquet") and fresh:
            fs.setTimes(st.getPath(), stamp, stamp)


def test_stream_sessions_restart_and_late_rows(spark, tmp_path):
    land = str(tmp_path / "land")
    out = str(tmp_path / "out")
    first = [_row("u", 0, 1), _row("u", 300, 2), _row("u", 601, 1), _row("v", 100, 5), _row("u", 650, 1)]
    second = [_row("u", 900, 3), _row("u", 200, 7200), _row("w", 4000, 1), _row(None, 4000, 1)]
    heartbeat = [(None, None, None, "2100-01-01 00:00:00", None, dt.datetime(2100, 1, 1))]
    _land(spark, land, first, 1_000_000_000_000)
    ST.run_session_stream(ST.read_event_stream(spark, land, files_per_trigger=1), out)
    _land(spark, land, second + heartbeat, 1_000_000_010_000)
    ST.run_session_stream(ST.read_event_stream(spark, land, files_per_trigger=1), out)
    _land(spark, land, heartbeat, 1_000_000_020_000)
    ST.run_session_stream(ST.read_event_stream(spark, land, files_per_trigger=1), out)

    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/sessions").select(
        "user_id", "session_start_ts", "session_end_ts", "event_count").collect())
    def on_time(r):
        sent = dt.datetime.strptime(r[3], "%Y-%m-%d %H:%M:%S")
        return r[2] is not None and r[5] - sent <= dt.timedelta(seconds=3600)

    ontime = spark.createDataFrame([r for r in first + second if on_time(r)], ST.SHOP_SCHEMA)
    want = sorted((r.user_id, r.session_start_ts, r.session_end_ts, r.event_count)
                  for r in S.sessions(ontime).collect())
    assert got == want
    late = spark.read.parquet(f"{out}/late").collect()
    assert [(r.user_id, r.event_time) for r in late] == [("u", "2026-03-02 00:03:20")]


def test_event_as_late_as_allowed_joins_its_session(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    heartbeat = [(None, None, None, "2100-01-01 00:00:00", None, dt.datetime(2100, 1, 1))]
    # The second file moves the clock to 3900 s; the third brings the event of 300 s, exactly 3600 s late.
    for i, rows in enumerate([[_row("u", 0, 0)], [_row("v", 3900, 0)], [_row("u", 300, 3600)], heartbeat, heartbeat]):
        _land(spark, land, rows, 1_000_000_000_000 + 10_000 * i)
        ST.run_session_stream(ST.read_event_stream(spark, land, files_per_trigger=1), out)
    got = spark.read.parquet(f"{out}/sessions").where("user_id = 'u'").collect()
    assert [(r.session_end_ts - r.session_start_ts, r.event_count) for r in got] == [(300, 2)]


def test_tagged_events_and_category_report_across_restarts(spark, tmp_path):
    heartbeat = [(None, None, None, "2100-01-01 00:00:00", None, dt.datetime(2100, 1, 1))]
    first = [_row("u", 0, 1), _row("u", 300, 2), _row("u", 300, 2), _row("v", 90, 0, "d"), _row("w", 500_000, -400_000)]
    second = [_row("u", 600, 3), _row("u", 901, 3), _row("u", 200, 7200), _row("v", 4000, 1, "d")]
    land, tagged, report = (str(tmp_path / x) for x in ("land", "tagged", "report"))
    for i, rows in enumerate([first, second, heartbeat, heartbeat]):
        _land(spark, land, rows, 1_000_000_000_000 + 10_000 * i)
        ST.run_sessionized_event_stream(ST.read_event_stream(spark, land, files_per_trigger=1), tagged)
        ST.run_category_report_stream(ST.read_event_stream(spark, land, files_per_trigger=1), report)

    ontime = spark.createDataFrame(first[:4] + second[:2] + second[3:], ST.SHOP_SCHEMA)
    want = S.sessionize_events(ontime)
    got = spark.read.parquet(f"{tagged}/events").select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    late = spark.read.parquet(f"{tagged}/late").collect()
    assert sorted((r.user_id, r.event_time) for r in late) == [("u", "2026-03-02 00:03:20"), ("w", "2026-03-07 18:53:20")]
    found = ST.category_report(spark, report)
    assert sorted(tuple(r) for r in found.collect()) == [("c", 2, 1, 600, 0), ("d", 2, 1, 0, 0)]
    # Users are counted in small tasks by then, whatever the reader's settings are.
    assert not [f for f in found.inputFiles() if "/users/" in f]


def _action(user, sec, kind, product="p", recv_delay=0, cat="c"):
    return (cat, product, *_row(user, sec, recv_delay)[2:4], kind, _row(user, sec, recv_delay)[5])


def test_sessions_are_cut_from_small_pieces_of_files(spark, tmp_path, monkeypatch):
    sink, pieces = ST.file_sink, {}

    def noted(df, path, checkpoint):
        pieces[path.rsplit("/", 1)[1]] = spark.conf.get("spark.sql.files.maxPartitionBytes")
        return sink(df, path, checkpoint)

    monkeypatch.setattr(ST, "file_sink", noted)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    _land(spark, str(tmp_path / "land"), [_row("u", 0, 1)], 1_000_000_000_000)
    ST.run_session_stream(ST.read_event_stream(spark, str(tmp_path / "land")), str(tmp_path / "out"))
    assert pieces["sessions"] == "16m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_events_meet_only_the_bounds_of_their_sessions(spark, tmp_path, monkeypatch):
    assign, columns = S.assign_sessions, []

    def noted(events, table, *rest):
        columns.append(table.columns)
        return assign(events, table, *rest)

    monkeypatch.setattr(S, "assign_sessions", noted)
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    heartbeat = [(None, None, None, "2100-01-01 00:00:00", None, dt.datetime(2100, 1, 1))]
    for i, rows in enumerate([[_row("u", 0, 1)], heartbeat, heartbeat]):
        _land(spark, land, rows, 1_000_000_000_000 + 10_000 * i)
        ST.run_sessionized_event_stream(ST.read_event_stream(spark, land), out)
    assert columns == [["user_id", "category", ST.SESSION_START, ST.SESSION_END]]
    assert [r.session_id for r in spark.read.parquet(f"{out}/events").collect()] == ["#u#c#1772409600"]
