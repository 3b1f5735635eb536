"""How session figures moved while events were still arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators.history import figures_as_known
from sessionflow.plans import sql as Q
from sessionflow.sources import load_table


def day_figures_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's session figures after every day of arrivals, to see how long a report should wait."""
    return figures_as_known(load_table(spark, data_dir, "shop_events").unionByName(load_table(spark, data_dir, "new_events")))


_ARRIVED = f"""(SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS known_on
  FROM {Q.valid_sql('(SELECT * FROM shop_events UNION ALL SELECT * FROM new_events)', ('user_id', 'category', 'received_at'))})"""

DAY_FIGURES_AS_KNOWN_SQL = f"""
WITH arrived AS {_ARRIVED},
known AS (
  SELECT as_of_date, user_id, category, event_time
  FROM (SELECT DISTINCT known_on AS as_of_date FROM arrived) JOIN arrived ON known_on <= as_of_date)
SELECT as_of_date, CAST(make_timestamp(session_start_ts * 1000000) AS DATE) AS session_date, count(*) AS sessions,
  count(DISTINCT user_id) AS distinct_users, CAST(sum(session_end_ts - session_start_ts) AS BIGINT) AS duration_sec
FROM {Q.sessions_sql('known', ('as_of_date', 'user_id', 'category'))} GROUP BY ALL
"""
