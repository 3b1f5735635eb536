"""Each job over the test tables against the DuckDB SQL that states its result.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys, when those folders exist under ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os

import pytest

from sessionflow.plans import  shop
from sessionflow.sources import tables
from tests.oracle import compare, duckdb_rows


def _folders(root):
    return [os.path.join(root, d) for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, d))]


def test_random_ids_match_apart_from_id(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    df = shop.sessionize_events_agg(spark, folder)
    ok, msg = compare(df, folder, shop.SESSIONIZE_EVENTS_SQL, drop=("session_id",))
    assert ok, msg
    rows = df.select("user_id", "category", "session_start_ts", "session_id").distinct().collect()
    per_id = {}
    for r in rows:
        per_id.setdefault(r.session_id, set()).add((r.user_id, r.category, r.session_start_ts))
    assert all(len(v) == 1 for v in per_id.values())
    assert len(per_id) == len({(r.user_id, r.category, r.session_start_ts) for r in rows})


def test_event_lists_hold_every_valid_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lists = shop.session_event_lists(spark, folder)
    total = sum(len(r.events) for r in lists.collect())
    assert total == shop.sessionize_events(spark, folder).count()


def test_approximate_jobs_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    _, exact = duckdb_rows(folder, shop.APPROX_DISTINCT_USERS_PER_CATEGORY_SQL)
    want = {r[0]: r[2] for r in exact}
    got = {r.category: r.approx_users for r in shop.approx_distinct_users_per_category(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(abs(got[c] - want[c]) <= 0.05 * want[c] for c in want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantiles_and_approx_histogram_against_exact(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    sessions_sql = f"SELECT category, session_end_ts - session_start_ts AS d FROM ({shop.SESSIONS_BY_USER_CATEGORY_SQL})"
    _, rows = duckdb_rows(path, f"""
        SELECT category, count(*), quantile_disc(d, 0.25), quantile_disc(d, 0.5),
               quantile_disc(d, 0.9), quantile_disc(d, 0.99)
        FROM ({sessions_sql}) GROUP BY category""")
    exact = {r[0]: tuple(int(x) for x in r[1:]) for r in rows}
    got = {r.category: (r.sessions, r.p25, r.p50, r.p90, r.p99) for r in shop.session_duration_quantiles(spark, path).collect()}
    assert got == exact  # every category holds far fewer than 10,000 sessions, so the sketch is exact
    _, hist = duckdb_rows(path, shop.APPROX_DURATION_HISTOGRAM_SQL)
    want = {r[0]: r[1:] for r in hist}
    approx = {r.category: tuple(r)[1:] for r in shop.approx_duration_histogram(spark, path).collect()}
    assert set(approx) == set(want)
    for c, w in want.items():
        for a, b in zip(approx[c], w):
            assert (a == 0) == (b == 0) and abs(a - b) <= 0.05 * b


def test_sessions_are_dealt_by_size(spark, tmp_path, monkeypatch):
    rows = [("lamps", f"lamp {i % 7}", f"user {i}", "2026-03-02 00:00:00", "page_view", None) for i in range(3000)]
    spark.createDataFrame(rows, shop.SHOP_COLUMNS.replace(",", " string,") + " timestamp").write.parquet(f"{tmp_path}/shop_events.parquet")
    for name in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"):
        monkeypatch.setitem(tables._SMALL_TASKS, f"spark.sql.adaptive.{name}", "4k")
    for query in (shop.sessions_by_user_category, shop.sessions_by_user_category_product):
        found = query(spark, str(tmp_path))
        assert found.count() == 3000
        assert len(found.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
