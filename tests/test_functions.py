"""Column expressions: strict time parsing, formatting, ids."""

from __future__ import annotations

import datetime as dt
import random

from sessionflow.functions import epoch_date, format_session_time, parse_event_time, session_id
from sessionflow.operators import sessions as S

CASES = {
    "2026-03-02 00:01:41": 1772409701,
    "2024-02-29 23:59:59": 1709251199,
    "2026-03-08 02:30:00": 1772937000,  # exists in UTC even where clocks jump
    "2026-02-29 12:00:00": None,
    "2026-02-30 12:00:00": None,
    "2026-03-02 00:01:41.5": None,
    "2026-03-02T00:01:41Z": None,
    "02-03-2026 00:01:41": None,
    "1772409600": None,
    "2026-3-2 0:1:41": None,
    " 2026-03-02 00:01:41": None,
    "2026-03-02 00:01:41 ": None,
    "2026-03-02 00:01:61": None,
    "2026-03-02 24:00:00": None,
    "n/a": None,
    "": None,
}


def test_parse_is_strict_and_zone_free(spark):
    df = spark.createDataFrame([(k,) for k in CASES] + [(None,)], "s string")
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = {r.s: r.t for r in df.select("s", parse_event_time("s").alias("t")).collect()}
        assert got == {**CASES, None: None}, zone
        back = df.select(format_session_time(parse_event_time("s")).alias("f"), "s").where("f is not null").collect()
        assert all(r.f == r.s for r in back)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_epoch_date_and_ids(spark):
    df = spark.createDataFrame([("x#1", "y", 1772409599)], "a string, b string, t long")
    r = df.select(epoch_date("t").alias("d"), session_id(["a", "b"], "t").alias("i")).first()
    assert r.d == dt.date(2026, 3, 1)
    assert r.i == "#x#1#y#1772409599"


def test_hot_key_with_copies_matches_brute_force(spark):
    # Invented traffic: one key holds a third of the rows, in bursts with many
    # exact copies, across two days; other keys are sparse.
    rng = random.Random(5)
    rows = []
    t = 0
    while len(rows) < 1200:
        t += rng.choice([1, 5, 299, 300, 301, 900, 4000])
        rows += [("hot", "c", t)] * rng.choice([1, 1, 2, 40])
    rows += [(f"u{i}", "c", rng.randint(0, 200000)) for i in range(2400)]
    base = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame(
        [(u, c, (base + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")) for u, c, s in rows],
        "user_id string, category string, event_time string",
    )
    want = {}
    for u, c, s in sorted(rows, key=lambda r: (r[0], r[2])):
        items = want.setdefault(u, [])
        if items and s - items[-1][1] <= 300:
            items[-1] = (items[-1][0], s, items[-1][2] + 1)
        else:
            items.append((s, s, 1))
    got = {}
    e0 = int(base.replace(tzinfo=dt.timezone.utc).timestamp())
    for r in S.sessions(df, split_seconds=600).collect():
        got.setdefault(r.user_id, []).append((r.session_start_ts - e0, r.session_end_ts - e0, r.event_count))
    assert {k: sorted(v) for k, v in got.items()} == want


def test_line_break_after_a_time_is_unreadable(spark):
    df = spark.createDataFrame([("2026-03-02 00:00:00",), ("2026-03-02 00:00:00\n",), ("2026-03-02 00:00:00\r\n",)], "t string")
    assert [r[0] for r in df.select(parse_event_time("t")).collect()] == [1772409600, None, None]
