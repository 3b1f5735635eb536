"""Reports over small session tables, sample events and band edges."""

from __future__ import annotations

from sessionflow.operators import reports as R
from sessionflow.operators import sessions as S

SESSION_SCHEMA = "session_id string, user_id string, category string, session_start_ts long, session_end_ts long"
PRODUCT_SCHEMA = (
    "session_id string, user_id string, category string, product string, session_start_ts long, session_end_ts long"
)


def _sessions(spark, rows):
    return spark.createDataFrame(
        [(f"s{i}", u, c, 100, 100 + d) for i, (u, c, d) in enumerate(rows)], SESSION_SCHEMA
    )


def test_histogram_counts_users_per_band(spark):
    s = _sessions(spark, [("kim", "rugs", 12), ("kim", "rugs", 35), ("lou", "rugs", 61), ("lou", "rugs", 3600),
                          ("kim", "pots", 299), ("max", "pots", 300)])
    got = {tuple(r) for r in R.duration_histogram(s).collect()}
    assert got == {("rugs", 1, 1, 1), ("pots", 0, 1, 1)}


def test_band_edges(spark):
    s = _sessions(spark, [("u", "c", 59), ("u", "c", 60), ("u", "c", 299), ("u", "c", 300)])
    bands = sorted(r.band for r in R.duration_bands(s).collect())
    assert bands == [0, 1, 1, 2]
    assert [tuple(r) for r in R.duration_histogram(s).collect()] == [("c", 1, 1, 1)]


def test_median_is_lower_and_observed(spark):
    s = _sessions(spark, [("kim", "rugs", d) for d in (7, 90, 15, 33, 64)] + [("lou", "pots", d) for d in (10, 20, 30, 41)])
    for exact in (False, True):
        got = {tuple(r) for r in R.median_session_duration(s, exact=exact).collect()}
        assert got == {("rugs", 33), ("pots", 20)}


def test_top_products_tied_tenth_place(spark):
    rows = [("s", "u", "c", f"p{i}", 0, 100 + i) for i in range(9)]
    rows += [("s", "u", "c", f"q{i}", 0, 50) for i in range(3)]
    ps = spark.createDataFrame(rows, PRODUCT_SCHEMA)
    out = R.top_products(ps).collect()
    assert len(out) == 12
    assert sorted(r.product_rank for r in out if r.product.startswith("q")) == [10, 10, 10]


def test_product_sessions_are_independent(spark):
    ev = spark.createDataFrame(
        [("u", "c", "A", "2026-03-02 00:00:00"), ("u", "c", "A", "2026-03-02 00:03:20"),
         ("u", "c", "B", "2026-03-02 00:00:50"), ("u", "c", "B", "2026-03-02 00:02:30")],
        "user_id string, category string, product string, event_time string",
    )
    tot = {r.product: r.total_session_duration_sec for r in R.top_products(S.sessions(ev, S.PRODUCT_KEYS)).collect()}
    assert tot == {"A": 200, "B": 100}


def test_quantiles_and_approx_histogram(spark):
    s = _sessions(spark, [("u1", "c", d) for d in range(0, 1000, 10)] + [("u2", "c", 400)])
    q = R.duration_quantiles(s, {"p50": 0.5, "p90": 0.9}).first()
    assert q.sessions == 101
    assert q.p50 in (490, 500) and q.p90 in (890, 900)
    h = R.approx_duration_histogram(s).first()
    assert tuple(h)[1:] == (1, 1, 2)


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], "user_id string, category string, event_time string")
    out = R.duration_histogram(S.sessions(empty))
    assert out.count() == 0
    assert out.columns == ["category", *R.HISTOGRAM_COLUMNS]


def test_top_products_without_sessions_cross_hours(spark):
    ev = spark.createDataFrame(
        [("u", "c", "A", f"2026-03-02 00:{m:02d}:00") for m in range(0, 60, 2)]
        + [("u", "c", "A", f"2026-03-02 01:{m:02d}:00") for m in range(0, 10, 2)],
        "user_id string, category string, product string, event_time string",
    )
    exact = R.top_products(S.sessions(ev, S.PRODUCT_KEYS)).first().total_session_duration_sec
    approx = R.approx_top_products(ev).first().total_session_duration_sec
    # One session from 00:00 to 01:08, over the edge of an hour.
    assert exact == approx == 4080
