"""Attribution, level shifts, frequent paths, return times and recommendations against plain Python."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionflow.operators import journeys as J
from sessionflow.operators import products as P
from sessionflow.operators import recommendations as R
from sessionflow.plans import activity, daily_users
from sessionflow.plans import sql as Q
from sessionflow.sources import load_table
from tests.conftest import time_text
from tests.oracle import duckdb_rows

EVENTS = "user_id string, category string, product string, event_time string, event_type string"
TABLES = pytest.mark.parametrize("name", ["sf0.001", "odd"])


def user_sessions(folder):
    """(user, start, category, events) of every session, ordered; events are (second, type)."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shop_events AS SELECT * FROM read_parquet('{folder}/shop_events.parquet')")
    rows = con.execute(f"SELECT user_id, category, event_ts, event_type FROM {Q.valid_sql('shop_events', ('user_id', 'category'))}").fetchall()
    keys = defaultdict(list)
    for user, category, second, kind in rows:
        keys[user, category].append((second, kind))
    sessions = []
    for (user, category), events in keys.items():
        events.sort(key=lambda e: e[0])
        held = []
        for event in events:
            if held and event[0] - held[-1][0] > 300:
                sessions.append((user, held[0][0], category, held))
                held = []
            held.append(event)
        sessions.append((user, held[0][0], category, held))
    return sorted(sessions, key=lambda s: s[:3])


@TABLES
def test_purchase_attribution(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    steps, purchases = Counter(), 0
    for _, found in itertools.groupby(user_sessions(folder), lambda s: s[0]):
        at = "start"
        for _, _, category, events in found:
            steps[at, category] += 1
            at = category
            if any(kind == "purchase" for _, kind in events):
                steps[at, "purchase"] += 1
                at, purchases = "start", purchases + 1
        if at != "start":
            steps[at, "none"] += 1
    out = Counter()
    for (a, _), n in steps.items():
        out[a] += n
    places = sorted(out)
    number = {p: i for i, p in enumerate(places)}

    def chance(removed=None):
        """Chance of a purchase from the start, by solving for it from everywhere."""
        a, b = np.eye(len(places)), np.zeros(len(places))
        for (x, y), n in steps.items():
            if y == "purchase":
                b[number[x]] += n / out[x]
            elif y not in ("none", removed):
                a[number[x], number[y]] -= n / out[x]
        return np.linalg.solve(a, b)[number["start"]]

    effect = {c: 1 - chance(c) / chance() for c in places if c != "start"}
    found = {r.category: (r.removal_effect, r.attributed_purchases) for r in activity.purchase_attribution(spark, folder).collect()}
    assert found.keys() == effect.keys()
    for c, e in effect.items():
        assert found[c] == pytest.approx((e, purchases * e / sum(effect.values())), abs=1e-9)


def test_nobody_purchases(spark):
    events = spark.createDataFrame([("ada", "lamps", None, time_text(0), "page_view")], EVENTS)
    assert [tuple(r) for r in J.purchase_attribution(J.session_steps(events)).collect()] == [("lamps", None, None)]
    assert J.purchase_attribution(J.session_steps(events.limit(0))).count() == 0


def test_cuts_are_the_cheapest():
    def cost(values, cuts, penalty):
        edges = [0, *cuts, len(values)]
        return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * len(cuts)

    rng = random.Random(5)
    for _ in range(150):
        values = np.array([rng.choice([0, 0, 1, 5]) for _ in range(rng.randint(1, 9))], float)
        penalty = rng.choice([0.5, 2.0, 8.0])
        every = [c for k in range(len(values)) for c in itertools.combinations(range(1, len(values)), k)]
        best = min(every, key=lambda c: (round(cost(values, c, penalty), 6), len(c), c))
        assert tuple(J.level_cuts(values, penalty)) == best


def test_level_shifts(spark):
    # One category moves from 2 rows an hour to 40 and back; another has a row in each hour.
    rows = [("u", "lamps", None, time_text(h * 3600 + i), "page_view") for h in range(20) for i in range(40 if 8 <= h < 14 else 2)]
    rows += [("u", "toys", None, time_text(h * 3600), "page_view") for h in range(20)] + [("u", None, None, time_text(0), "page_view")]
    found = sorted(tuple(r)[2:] + (r.shift_start.hour,) for r in J.traffic_level_shifts(spark.createDataFrame(rows, EVENTS)).collect() if r.category == "lamps")
    assert [(a, b) for a, b, _ in found] == [(2.0, 40.0), (40.0, 2.0)]
    assert J.traffic_level_shifts(spark.createDataFrame(rows[-21:], EVENTS)).count() == 0
    assert J.traffic_level_shifts(spark.createDataFrame([], EVENTS)).count() == 0


@TABLES
def test_frequent_session_paths(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    sessions = []
    for _, _, _, events in user_sessions(folder):
        seconds = defaultdict(set)
        for second, kind in events:
            seconds[second] |= {kind} - {None}
        sessions.append([seconds[s] for s in sorted(seconds)])

    def takes(session, path):
        """Whether a session has the path's events in order, each picked as early as possible."""
        left = iter(session)
        return all(any(step in kinds for kinds in left) for step in path)

    kinds = sorted({k for s in sessions for x in s for k in x})
    frequent, level = {}, {(): sessions}
    while level:
        longer = {(*path, k): [s for s in found if takes(s, (*path, k))] for path, found in level.items() for k in kinds}
        level = {path: found for path, found in longer.items() if 100 * len(found) >= 2 * len(sessions)}
        frequent |= {" > ".join(path): (len(found), len(found) / len(sessions)) for path, found in level.items() if len(path) > 1}
    found = {r.path: (r.sessions, r.share) for r in activity.frequent_session_paths(spark, folder).collect()}
    assert found == frequent


@TABLES
def test_distinct_users_of_any_span(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    exact = {r[:3]: r[3] for r in duckdb_rows(folder, daily_users.EXACT_USERS_ANY_RANGE_SQL)[1]}
    found = {tuple(r)[:3]: r.approx_users for r in daily_users.distinct_users_any_range(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, n / 20) for k, n in exact.items())


def test_many_users_of_a_span_and_a_delivery_that_comes_twice(spark, tmp_path):
    store = str(tmp_path / "users")
    day = F.concat(F.lit("2026-03-0"), (F.col("id") % 3 + 1).cast("string"), F.lit(" 00:00:00"))
    first = spark.range(60000).select(F.concat(F.lit("u"), F.col("id") % 50000).alias("user_id"), F.lit("lamps").alias("category"), day.alias("event_time"))
    daily_users.add_delivery(spark, store, first.where("user_id < 'u3'"), "first")
    for _ in range(2):
        daily_users.add_delivery(spark, store, first, "second")
    users = {(str(r.from_date)[-1], str(r.to_date)[-1]): r.approx_users for r in daily_users.users_by_span(daily_users.read_summaries(spark, store)).collect()}
    assert len(users) == 6
    assert users["1", "3"] == pytest.approx(50000, rel=0.05) and users["2", "2"] == pytest.approx(20000, rel=0.05)


def test_recommendations_beat_the_most_popular_products(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    opened = P.session_products(load_table(spark, folder, "shop_events")).checkpoint()
    hidden = F.pmod(F.xxhash64("user_id", "category", "product"), F.lit(5)) == 0
    held, own, popular = defaultdict(set), defaultdict(set), Counter()
    for r in opened.select("user_id", "category", "product", hidden.alias("hidden")).distinct().collect():
        (held if r.hidden else own)[r.user_id].add(r[1:3])
        popular[r[1:3]] += not r.hidden
    found = defaultdict(list)
    for r in R.recommend_products(opened.where(~hidden)).collect():
        found[r.user_id].append((r.place, (r.category, r["product"])))
    order = [p for p, _ in popular.most_common()]
    hits = usual = 0
    for user, products in held.items():
        given = [p for _, p in found[user]]
        assert not own[user] & set(given) and sorted(place for place, _ in found[user]) == list(range(1, len(given) + 1))
        hits += len(products & set(given))
        usual += len(products & set(itertools.islice((p for p in order if p not in own[user]), 10)))
    assert hits > 1.5 * usual > 0


def test_recommended_products_share_sessions_with_those_opened(spark):
    rows = [(u, "lamps", p, time_text(60 * i), "page_view") for u in ("ada", "bo", "cy") for i, p in enumerate(["bulb", "shade", "cord"])]
    rows += [("dee", "lamps", "bulb", time_text(0), "page_view"), ("eve", "toys", "kite", time_text(0), "page_view"), ("fay", "toys", None, time_text(0), "page_view")]
    found = R.recommend_products(P.session_products(spark.createDataFrame(rows, EVENTS))).collect()
    assert {(r.user_id, r["product"]) for r in found} == {("dee", "shade"), ("dee", "cord")}


def test_recommendations_are_the_same_in_many_blocks_of_users(spark):
    rows = [(f"user {u}", "lamps", f"lamp {(u * 7 + i * i) % 23}", time_text(60 * i), "page_view") for u in range(40) for i in range(4)]
    opened = P.session_products(spark.createDataFrame(rows, EVENTS)).checkpoint()
    whole, blocks = ({(r.user_id, r["product"]) for r in R.recommend_products(opened, top=30, block_ratings=n).collect()} for n in (1000, 5))
    own = {(u, p) for u, _, p, _, _ in rows}
    related = {(u, q) for u, p in own for v, o in own if o == p for w, q in own if w == v} - own
    assert whole == blocks == related


def test_numbers_have_no_gaps(spark):
    rows = spark.createDataFrame([(str(i % 700), i % 3) for i in range(3000)], "a string, b int")
    assert sorted(r.n for r in R.numbered(rows, ["a", "b"], "n").collect()) == list(range(2100))
