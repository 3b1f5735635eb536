"""The shared folder and day-partitioned writes."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sessionflow.plans.export import write_sessionized_by_day
from sessionflow.sources import shared_dir, small_tasks


def test_cluster_without_shared_folder_is_refused():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_large_days_are_split_and_other_days_stay(spark, tmp_path):
    out = str(tmp_path / "days")
    day = lambda n: F.lit(dt.date(2026, 3, n)).alias("event_date")
    text = F.sha2(F.col("id").cast("string"), 512).alias("text")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "64k")
    try:
        rows = spark.range(20_000, numPartitions=8)
        write_sessionized_by_day(rows.select(text, day(2)).union(rows.limit(5).select(text, day(3))), out)
    finally:
        spark.conf.unset(key)
    assert len(list((tmp_path / "days" / "event_date=2026-03-02").glob("*.parquet"))) > 1
    write_sessionized_by_day(spark.range(7).select(text, day(3)), out)
    counts = {str(r.event_date): r["count"] for r in spark.read.parquet(out).groupBy("event_date").count().collect()}
    assert counts == {"2026-03-02": 20_000, "2026-03-03": 7}


def test_small_tasks_share_out_a_large_shuffle(spark, tmp_path):
    before = dict(spark.conf.getAll)
    with pytest.raises(InterruptedError), small_tasks(spark):
        spark.range(2_000_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).groupBy("text").count().write.parquet(str(tmp_path / "out"))
        raise InterruptedError
    # The session itself shuffles into eight parts.
    assert len(list((tmp_path / "out").glob("part-*"))) > 8
    assert dict(spark.conf.getAll) == before
