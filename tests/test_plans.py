"""Plan shape: pruned scans, no Python in the hot path, no pair-producing joins."""

from __future__ import annotations

import os

import pytest

from sessionflow.operators import reports as R
from sessionflow.operators import sessions as S
from sessionflow.sources import load_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 tables")
    return load_table(spark, path, "shop_events")


def test_sessions_plan(shop):
    plan = _plan(S.sessions(shop))
    assert "ReadSchema: struct<category:string,user_id:string,event_time:string>" in plan
    assert "IsNotNull(user_id)" in plan and "IsNotNull(category)" in plan
    for bad in ("Join", "Python", "CartesianProduct", "Generate"):
        assert bad not in plan, bad
    assert plan.count("Exchange") <= 3


def test_tagging_plan_has_one_bounded_join(shop):
    plan = _plan(S.sessionize_events(shop))
    assert "Python" not in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert plan.count("Join") == 1
    assert "_sf_b" in plan  # the time bucket is a join key


def test_reports_have_no_distinct_expansion(shop):
    plan = _plan(R.duration_histogram(S.sessions(shop)))
    assert "Expand" not in plan
    top = _plan(R.top_products(S.sessions(shop, S.PRODUCT_KEYS)))
    assert "WindowGroupLimit" in top
