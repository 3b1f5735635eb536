"""Co-session pairs and rank against brute-force versions."""

from __future__ import annotations

import itertools

import numpy as np

from sessionflow.operators import products as P
from sessionflow.plans import products as plans

EVENTS = "user_id string, category string, product string, event_time string"


def test_pairs_brute_force(spark):
    rows = []
    # u1 views a, b, c in one session, then a and d after a long gap.
    for m, p in [(0, "a"), (1, "b"), (2, "c"), (2, "c"), (40, "a"), (41, "d")]:
        rows.append(("u1", "k", p, f"2026-03-02 00:{m:02d}:00"))
    rows += [("u2", "k", "b", "2026-03-02 00:00:00"), ("u2", "k", "a", "2026-03-02 00:04:59"),
             ("u2", "k2", "a", "2026-03-02 00:00:00"), ("u3", "k", None, "2026-03-02 00:00:00")]
    sp = P.session_products(spark.createDataFrame(rows, EVENTS))
    got = {(r.category, r.product_a, r.product_b): r.sessions for r in P.co_session_pairs(sp).collect()}
    sessions = [{"a", "b", "c"}, {"a", "d"}, {"a", "b"}]
    want = {}
    for s in sessions:
        for a, b in itertools.combinations(sorted(s), 2):
            want[("k", a, b)] = want.get(("k", a, b), 0) + 1
    assert got == want


def test_pairs_of_a_session_with_very_many_products(spark):
    products = [f"p{i:04d}" for i in range(2500)]
    rows = [("u", "k", p, f"2026-03-02 00:00:{i % 60:02d}") for i, p in enumerate(products)]
    rows += [("v", "k", "p0001", "2026-03-02 00:00:00"), ("v", "k", "p2400", "2026-03-02 00:01:00")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        pairs = P.co_session_pairs(P.session_products(spark.createDataFrame(rows, EVENTS)), tile=100).checkpoint()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert pairs.count() == pairs.select("product_a", "product_b").distinct().count() == 2500 * 2499 // 2
    assert pairs.where("product_a >= product_b").count() == 0
    assert [tuple(r) for r in pairs.where("sessions > 1").collect()] == [("k", "p0001", "p2400", 2)]


def _pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
            else:
                flow += r[i] / n
        r = (1 - d) / n + d * flow
    return dict(zip(nodes, r))


def test_rank_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("d", "e", 1)]
    pairs = spark.createDataFrame([("k", a, b, x) for a, b, x in edges],
                                  "category string, product_a string, product_b string, sessions long")
    nodes = spark.createDataFrame([("k", p) for p in "abcdef"] + [("z", "q")], "category string, product string")
    got = {(r.category, r.product): r.score for r in P.co_session_rank(pairs, nodes, check_every=5).collect()}
    want = _pagerank(list("abcdef"), edges)
    for p, v in want.items():
        assert abs(got[("k", p)] - v) < 1e-8
    assert abs(sum(v for (c, _), v in got.items() if c == "k") - 1) < 1e-9
    assert got[("z", "q")] == 1.0


def test_rank_cuts_sessions_once(spark, tmp_path, monkeypatch):
    rows = [("u", "k", p, f"2026-03-02 00:00:0{i}") for i, p in enumerate("ab")] + [("v", "k", "c", "2026-03-02 00:00:00")]
    spark.createDataFrame(rows, EVENTS).write.parquet(str(tmp_path / "shop_events.parquet"))
    pairs, read = P.co_session_pairs, []

    def noted(sp, keys):
        read.extend(sp.inputFiles())
        return pairs(sp, keys)

    monkeypatch.setattr(P, "co_session_pairs", noted)
    got = {r["product"]: r.score for r in plans.product_co_session_rank(spark, str(tmp_path)).collect()}
    assert read == []  # session products are kept by then, not made anew from the events
    assert got["a"] == got["b"] > got["c"]
