"""Jobs over stored session tables (``prior_sessions``, ``product_sessions``)
and jobs that match new events against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import reports as R
from sessionflow.operators import sessions as S
from sessionflow.plans import sql as Q
from sessionflow.sources import load_table

UC = ("user_id", "category")


def median_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lower median length per category of stored sessions."""
    return R.median_session_duration(load_table(spark, data_dir, "prior_sessions"))


MEDIAN_SESSION_DURATION_SQL = f"""
SELECT category, {Q.lower_median_sql('session_end_ts - session_start_ts')} AS duration_median
FROM prior_sessions GROUP BY category
"""


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per length band and category of stored sessions."""
    return R.duration_histogram(load_table(spark, data_dir, "prior_sessions"))


DURATION_HISTOGRAM_SQL = """
SELECT category,
  count(DISTINCT CASE WHEN session_end_ts - session_start_ts < 60 THEN user_id END) AS session_less_1min_cnt,
  count(DISTINCT CASE WHEN session_end_ts - session_start_ts >= 60 AND session_end_ts - session_start_ts < 300 THEN user_id END) AS session_less_5min_cnt,
  count(DISTINCT CASE WHEN session_end_ts - session_start_ts >= 300 THEN user_id END) AS session_more_5min_cnt
FROM prior_sessions GROUP BY category
"""


def time_on_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stored session seconds and sessions per category and product."""
    return R.time_on_product(load_table(spark, data_dir, "product_sessions"))


TIME_ON_PRODUCT_SQL = """
SELECT category, product, CAST(sum(session_end_ts - session_start_ts) AS BIGINT) AS total_session_duration_sec,
       count(*) AS session_count
FROM product_sessions GROUP BY category, product
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 products per category by stored session time, ties kept."""
    return R.top_products(load_table(spark, data_dir, "product_sessions"))


TOP_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT category, product, total_session_duration_sec,
         CAST(rank() OVER (PARTITION BY category ORDER BY total_session_duration_sec DESC) AS INTEGER) AS product_rank
  FROM (SELECT category, product, CAST(sum(session_end_ts - session_start_ts) AS BIGINT) AS total_session_duration_sec
        FROM product_sessions GROUP BY category, product))
WHERE product_rank <= 10
"""


def product_time_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product ranked in its category, plain and dense ranks."""
    totals = R.time_on_product(load_table(spark, data_dir, "product_sessions")).drop("session_count")
    return R.rank_products(totals, dense=True)


PRODUCT_TIME_RANKS_SQL = """
SELECT category, product, total_session_duration_sec,
       CAST(rank() OVER (PARTITION BY category ORDER BY total_session_duration_sec DESC) AS INTEGER) AS product_rank,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY total_session_duration_sec DESC) AS INTEGER) AS dense_rank
FROM (SELECT category, product, CAST(sum(session_end_ts - session_start_ts) AS BIGINT) AS total_session_duration_sec
      FROM product_sessions GROUP BY category, product)
"""


def merge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored partial sessions fused into whole sessions."""
    return S.merge_sessions(load_table(spark, data_dir, "prior_sessions"), UC)


MERGE_SESSIONS_SQL = f"""
SELECT session_id, user_id, category, session_start_ts, session_end_ts, pieces
FROM {Q.merged_sql("(SELECT user_id, category, session_start_ts AS s, session_end_ts AS e, 1 AS w FROM prior_sessions)", UC)}
"""


def extend_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sessions widened, bridged or joined by the later delivery."""
    prior = load_table(spark, data_dir, "prior_sessions")
    new = load_table(spark, data_dir, "new_events")
    return S.extend_sessions(prior, new, UC)


EXTEND_SESSIONS_SQL = f"""
SELECT session_id, user_id, category, session_start_ts, session_end_ts, CAST(w AS BIGINT) AS new_events
FROM {Q.merged_sql(
    "(SELECT user_id, category, session_start_ts AS s, session_end_ts AS e, 0 AS w FROM prior_sessions "
    "UNION ALL SELECT user_id, category, event_ts AS s, event_ts AS e, 1 AS w FROM "
    + Q.valid_sql('new_events', UC) + ")", UC)}
"""


def assign_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid shop events paired with every stored session holding them."""
    ev = S.valid_events(load_table(spark, data_dir, "shop_events"), UC)
    ev = ev.select("category", "product", "user_id", "event_time", "event_type", "event_ts")
    st = load_table(spark, data_dir, "prior_sessions")
    pairs = S.assign_sessions(ev, st, UC, "event_ts")
    return pairs.select(
        "category", "product", "user_id", "event_time", "event_type",
        "session_id", "session_start_ts", "session_end_ts",
    )


ASSIGN_SESSIONS_SQL = f"""
SELECT e.category, e.product, e.user_id, e.event_time, e.event_type, s.session_id, s.session_start_ts, s.session_end_ts
FROM {Q.valid_sql('shop_events', UC)} e JOIN prior_sessions s
  ON e.user_id = s.user_id AND e.category = s.category
 AND e.event_ts BETWEEN s.session_start_ts AND s.session_end_ts
"""


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored session id, the span of shop events inside its rows."""
    ev = S.valid_events(load_table(spark, data_dir, "shop_events"), UC).select(*UC, "event_ts")
    st = load_table(spark, data_dir, "prior_sessions")
    pairs = S.assign_sessions(ev, st, UC, "event_ts")
    return S.session_bounds(pairs, UC)


SESSION_BOUNDS_SQL = f"""
SELECT s.user_id, s.category, s.session_id, min(s.session_start_ts) AS session_start_ts,
       min(e.event_ts) AS first_event_ts, max(e.event_ts) AS last_event_ts, count(*) AS pairs
FROM {Q.valid_sql('shop_events', UC)} e JOIN prior_sessions s
  ON e.user_id = s.user_id AND e.category = s.category
 AND e.event_ts BETWEEN s.session_start_ts AND s.session_end_ts
GROUP BY s.user_id, s.category, s.session_id
"""
