"""Clean event tables, and figures as they stood while events arrived."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from sessionflow.functions import read_event_time
from sessionflow.operators.history import figures_as_known
from sessionflow.operators.quality import mend_events

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 2, tzinfo=UTC)


def test_read_event_time(spark):
    second = int(dt.datetime(2026, 3, 2, 1, 2, 3, tzinfo=UTC).timestamp())
    good = [
        "2026-03-02 01:02:03", "2026-03-02T01:02:03Z", "2026-3-2 1:2:3", "02/03/2026 01:02:03", "2/3/2026T1:02:03.999Z", " 2026-03-02 01:02:03.5 \n", str(second),
    ]
    bad = ["2026-02-30 00:00:00", "2026-03-02 00:00:61", "30/02/2026 00:00:00", "n/a", "", " ", None, "2026-03-02", "9" * 30, "9" * 17, "2026-03-02 01:02:03+01:00", "x 5"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", read_event_time("t").alias("ts")).collect()
    assert {r.t: r.ts for r in rows} == {t: second for t in good} | {t: None for t in bad}


def test_mend_events(spark):
    rows = [
        ("Kitchen ", "pan", "Ada", "2026-03-02 00:00:01", "view", START + dt.timedelta(hours=2)),
        ("kitchen", "pan", "ada", "02/03/2026 0:00:01", "view", START + dt.timedelta(hours=1)),
        ("kitchen", "Pan", "ada", "2026-03-02 00:00:01", "view", START),
        ("kitchen", None, "ada", "2026-03-02 00:00:01", None, START),
        ("kitchen", None, "ada", "2026-03-02 00:00:01", None, None),
        (" ", "pan", "ada", "2026-03-02 00:00:01", "view", START),
        ("kitchen", "pan", None, "n/a", "view", START),
        ("kitchen", "pan", "ada", None, "view", START),
        ("kitchen", "pan", "ada", "n/a", "view", START),
    ]
    clean, unusable = mend_events(spark.createDataFrame(rows, "category string, product string, user_id string, event_time string, event_type string, received_at timestamp"))
    second = int(START.timestamp()) + 1
    found = {(r.category, r.product, r.user_id, r.event_ts, r.event_type): (r.received_at.astimezone(UTC), r.copies) for r in clean.collect()}
    assert found == {
        ("kitchen", "pan", "ada", second, "view"): (START + dt.timedelta(hours=1), 2),
        ("kitchen", "Pan", "ada", second, "view"): (START, 1),
        ("kitchen", None, "ada", second, None): (START, 2),
    }
    assert sorted((r.reason, r.category) for r in unusable.collect()) == [("bad_time", "kitchen"), ("null_category", " "), ("null_time", "kitchen"), ("null_user", "kitchen")]


def figures(events):
    """The figures in plain Python: sessions of all known events, for each day of arrivals."""
    out = {}
    for as_of in {known for *_, known in events}:
        times = defaultdict(set)
        for user, category, t, known in events:
            if known <= as_of:
                times[user, category].add(t)
        days = defaultdict(list)
        for (user, _), ts in times.items():
            ts = sorted(ts)
            starts = [i for i, t in enumerate(ts) if i == 0 or t - ts[i - 1] > 300]
            for i, j in zip(starts, [*starts[1:], len(ts)]):
                days[ts[i] // 86400].append((user, ts[j - 1] - ts[i]))
        out |= {(as_of, day): (len(s), len({u for u, _ in s}), sum(d for _, d in s)) for day, s in days.items()}
    return out


def test_figures_as_known(spark):
    rng = random.Random(5)
    # Around midnight, so that late events also move a session's start to the day before.
    events = [(rng.choice("abc"), rng.choice("xy"), 86400 * 3 + rng.randrange(-4000, 4000), rng.randrange(3, 9)) for _ in range(150)]
    events += [events[0][:3] + (12,)]  # a day on which only a repeat arrives
    rows = [(u, c, dt.datetime.fromtimestamp(t, UTC).strftime("%Y-%m-%d %H:%M:%S"), dt.datetime.fromtimestamp(k * 86400 + 86399.5, UTC)) for u, c, t, k in events]
    rows += [(None, "x", rows[0][2], rows[0][3]), ("a", "x", "n/a", rows[0][3]), ("a", "x", rows[0][2], None)]
    schema = "user_id string, category string, event_time string, received_at timestamp"
    epoch = dt.date(1970, 1, 1)
    found = {((r[0] - epoch).days, (r[1] - epoch).days): tuple(r[2:]) for r in figures_as_known(spark.createDataFrame(rows, schema)).collect()}
    assert found == figures(events)
    assert figures_as_known(spark.createDataFrame([], schema)).collect() == []
