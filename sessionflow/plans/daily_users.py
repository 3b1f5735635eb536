"""Approximate distinct users per category over any span of days, from small stored summaries.

One summary per category and day holds a sketch of its users, of 16 KB at most
however many there are. Sketches can be joined without counting a user twice,
so a delivery is added to the stored ones, and any span of days is answered from
them alone. A new set of summaries is published in one step, together with the
names of the deliveries in it, so that none is added twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions import epoch_date
from sessionflow.operators import sessions as S
from sessionflow.plans import sql as Q
from sessionflow.sources import fresh_path, load_table
from sessionflow.sources.published import newest, publish

UC = ("user_id", "category")

#: Sketches have two to this power registers, which makes estimates wrong by some 0.8 %.
REGISTERS = 14


def summarize(events: DataFrame) -> DataFrame:
    """``category, event_date, users``: a sketch of the users with a valid event."""
    days = S.valid_events(events, UC).select(*UC, epoch_date("event_ts").alias("event_date"))
    return days.groupBy("category", "event_date").agg(F.hll_sketch_agg("user_id", REGISTERS).alias("users"))


def read_summaries(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(f"{store_dir}/summaries/{newest(spark, store_dir, {})[1]['summaries']}")


def add_delivery(spark: SparkSession, store_dir: str, events: DataFrame, name: str) -> None:
    """Add ``events`` to the stored summaries, unless a delivery of this ``name`` is already in them."""
    number, current = newest(spark, store_dir, {"summaries": None, "deliveries": []})
    if name in current["deliveries"]:
        return
    found = summarize(events)
    if current["summaries"]:
        both = read_summaries(spark, store_dir).unionByName(found)
        found = both.groupBy("category", "event_date").agg(F.hll_union_agg("users").alias("users"))
    version = uuid.uuid4().hex
    found.write.parquet(f"{store_dir}/summaries/{version}")
    publish(spark, store_dir, number, {"summaries": version, "deliveries": [*current["deliveries"], name]})


def users_by_span(summaries: DataFrame) -> DataFrame:
    """``category, from_date, to_date, approx_users`` for every two days of a category, which may be the same.

    A span's sketch is that of the span a day shorter joined with one more day.
    """
    starts = summaries.select("category", F.col("event_date").alias("from_date"))
    days = starts.join(summaries, "category").where("from_date <= event_date")
    longer = Window.partitionBy("category", "from_date").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    users = F.hll_sketch_estimate(F.hll_union_agg("users").over(longer))
    return days.select("category", "from_date", F.col("event_date").alias("to_date"), users.alias("approx_users"))


def distinct_users_any_range(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Distinct users of both deliveries for every category and span of days."""
    store_dir = store_dir or fresh_path(spark, "daily_users")
    for name in ("shop_events", "new_events"):
        add_delivery(spark, store_dir, load_table(spark, data_dir, name), name)
    return users_by_span(read_summaries(spark, store_dir))


#: The exact numbers, which the estimates must come close to.
EXACT_USERS_ANY_RANGE_SQL = f"""
WITH seen AS (SELECT DISTINCT category, user_id, CAST(make_timestamp(event_ts * 1000000) AS DATE) AS day
              FROM {Q.valid_sql('(SELECT * FROM shop_events UNION ALL SELECT * FROM new_events)', UC)}),
     days AS (SELECT DISTINCT category, day FROM seen)
SELECT a.category, a.day AS from_date, b.day AS to_date, count(DISTINCT user_id) AS users
FROM days a JOIN days b ON a.category = b.category AND a.day <= b.day
JOIN seen s ON s.category = a.category AND s.day BETWEEN a.day AND b.day
GROUP BY ALL
"""
