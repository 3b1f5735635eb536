"""Data checks against plain Python over the same rows."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sessionflow.operators import quality as QC
from sessionflow.plans import quality


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_key_spelling_variants_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    table = pq.read_table(os.path.join(path, "shop_events.parquet"), columns=["category", "user_id"])
    want = set()
    for col in ("category", "user_id"):
        counts = Counter(v for v in table.column(col).to_pylist() if v is not None)
        spellings = {}
        for v in counts:
            spellings.setdefault(v.strip().lower(), []).append(v)
        for norm, vals in spellings.items():
            if len(vals) >= 2:
                want |= {(col, norm, v, counts[v]) for v in vals}
    got = {tuple(r) for r in quality.key_spelling_variants(spark, path).collect()}
    assert got == want


def test_invalid_reasons_in_order(spark):
    rows = [(None, None, None), ("u", None, "x"), ("u", "c", None), ("u", "c", "2026-02-29 00:00:00"),
            ("u", "c", " 2026-03-02 00:00:00"), ("u", "c", "2026-03-02 00:00:00")]
    df = spark.createDataFrame(rows, "user_id string, category string, event_time string")
    valid, bad = QC.split_invalid(df)
    assert valid.count() == 1
    assert [r.reason for r in bad.collect()] == ["null_user", "null_category", "null_time", "bad_time", "bad_time"]


def test_redelivered_matches_nulls(spark):
    schema = "category string, product string, user_id string, event_time string, event_type string"
    new = spark.createDataFrame([("c", None, "u", "t", "e"), ("c", None, "u", "t", "e"), ("x", "p", "u", "t", "e")], schema)
    old = spark.createDataFrame([("c", None, "u", "t", "e"), ("y", "p", "u", "t", "e")], schema)
    assert [tuple(r) for r in QC.redelivered(new, old).collect()] == [("c", None, "u", "t", "e", 2, 1)]
