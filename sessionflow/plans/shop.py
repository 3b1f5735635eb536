"""Session jobs over the shop's main event delivery (table ``shop_events``).

Each job is a function of ``(spark, data_dir)`` that reads the named tables
under ``data_dir`` and returns a lazy DataFrame. Each ``*_SQL`` constant
states the same result in DuckDB SQL over the same tables, as a check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators import reports as R
from sessionflow.operators import sessions as S
from sessionflow.plans import sql as Q
from sessionflow.sources import fresh_path, load_table, small_tasks, to_events

SHOP = "shop_events"
UC = ("user_id", "category")
UCP = ("user_id", "category", "product")
SHOP_COLUMNS = "category, product, user_id, event_time, event_type, received_at"


def _shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, SHOP)


def _kept(sessions: DataFrame, name: str) -> DataFrame:
    """Sessions written to the shared folder by as many tasks as the events ask for, and read back."""
    spark = sessions.sparkSession
    path = fresh_path(spark, name)
    with small_tasks(spark):
        sessions.write.parquet(path)
    return spark.read.parquet(path)


# -- parsing and per-event views --------------------------------------------


def bind_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five columns of the main delivery, by position, as event records."""
    return to_events(load_table(spark, data_dir, "shop_events"))


BIND_EVENTS_SQL = "SELECT category, product, user_id, event_time, event_type FROM shop_events"


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop row with ``event_ts``, the strict epoch second (or null)."""
    return S.with_event_seconds(_shop(spark, data_dir))


PARSE_EVENT_TIME_SQL = f"SELECT {SHOP_COLUMNS}, {Q.epoch_sql('event_time')} AS event_ts FROM shop_events"


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle seconds before each valid event within its user and category."""
    return S.event_gaps(_shop(spark, data_dir), UC)


EVENT_GAPS_SQL = f"""
WITH v AS {Q.valid_sql('shop_events', UC)},
c AS (SELECT user_id, category, event_ts, count(*) AS n,
             lag(event_ts) OVER (PARTITION BY user_id, category ORDER BY event_ts) AS prev
      FROM v GROUP BY user_id, category, event_ts)
SELECT {SHOP_COLUMNS}, v.event_ts,
       CASE WHEN c.prev IS NULL THEN NULL WHEN c.n > 1 THEN 0 ELSE v.event_ts - c.prev END AS gap_seconds
FROM v JOIN c USING (user_id, category, event_ts)
"""


# -- sessions ----------------------------------------------------------------


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second each user-and-category session starts, with rows in that second."""
    return S.session_starts(_shop(spark, data_dir), UC)


SESSION_STARTS_SQL = f"""
WITH n AS {Q.numbered_sql('shop_events', UC)}
SELECT user_id, category, event_ts AS session_start_ts, count(*) AS start_events
FROM (SELECT *, min(event_ts) OVER (PARTITION BY user_id, category, sn) AS s0 FROM n)
WHERE event_ts = s0 GROUP BY user_id, category, event_ts
"""


def session_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-and-category sessions tiling the timeline up to the next start."""
    return S.session_borders(_shop(spark, data_dir), UC)


SESSION_BORDERS_SQL = f"""
SELECT session_id, user_id, category, session_start_ts,
       lead(session_start_ts) OVER (PARTITION BY user_id, category ORDER BY session_start_ts) - 1 AS session_end_ts
FROM {Q.sessions_sql('shop_events', UC)}
"""


def sessions_by_user_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user-and-category session with its bounds and size."""
    return _kept(S.sessions(_shop(spark, data_dir), UC).select("session_id", *UC, "session_start_ts", "session_end_ts", "event_count"), "sessions")


SESSIONS_BY_USER_CATEGORY_SQL = f"""
SELECT session_id, user_id, category, session_start_ts, session_end_ts, event_count
FROM {Q.sessions_sql('shop_events', UC)}
"""


def sessions_by_user_category_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user, category and product session with its bounds."""
    return _kept(S.sessions(_shop(spark, data_dir), UCP).select("session_id", *UCP, "session_start_ts", "session_end_ts"), "product_sessions")


SESSIONS_BY_USER_CATEGORY_PRODUCT_SQL = f"""
SELECT session_id, user_id, category, product, session_start_ts, session_end_ts
FROM {Q.sessions_sql('shop_events', UCP)}
"""


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid shop row tagged with its session's id, start and end."""
    return S.sessionize_events(_shop(spark, data_dir), UC)


SESSIONIZE_EVENTS_SQL = f"""
SELECT {SHOP_COLUMNS},
       '#' || user_id || '#' || category || '#' || CAST(s_start AS VARCHAR) AS session_id,
       {Q.fmt_sql('s_start')} AS session_start_ts, {Q.fmt_sql('s_end')} AS session_end_ts
FROM {Q.tagged_sql('shop_events', UC)}
"""


def sessionize_events_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same tagging, built by grouping, with a random id per session."""
    return S.sessionize_events_agg(_shop(spark, data_dir), UC)


def session_event_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user-and-category session with the list of its member events."""
    return S.session_event_lists(_shop(spark, data_dir), UC)


def session_duration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and length band of each user-and-category session."""
    s = R.duration_bands(S.sessions(_shop(spark, data_dir), UC))
    return s.select("session_id", "user_id", "category", "session_duration_sec", "band")


SESSION_DURATION_BANDS_SQL = f"""
SELECT session_id, user_id, category, session_end_ts - session_start_ts AS session_duration_sec,
       CAST(CASE WHEN session_end_ts - session_start_ts < 60 THEN 0
                 WHEN session_end_ts - session_start_ts < 300 THEN 1 ELSE 2 END AS INTEGER) AS band
FROM {Q.sessions_sql('shop_events', UC)}
"""


def exact_median_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median session length per category."""
    return R.median_session_duration(S.sessions(_shop(spark, data_dir), UC), exact=True)


EXACT_MEDIAN_SESSION_DURATION_SQL = f"""
SELECT category, {Q.lower_median_sql('session_end_ts - session_start_ts')} AS duration_median
FROM {Q.sessions_sql('shop_events', UC)} GROUP BY category
"""


def session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 25th, 50th, 90th and 99th percentile of session length."""
    qs = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    return R.duration_quantiles(S.sessions(_shop(spark, data_dir), UC), qs)


SESSION_DURATION_QUANTILES_SQL = f"""
SELECT category, count(*) AS sessions,
       CAST(quantile_disc(d, 0.25) AS BIGINT) AS p25, CAST(quantile_disc(d, 0.5) AS BIGINT) AS p50,
       CAST(quantile_disc(d, 0.9) AS BIGINT) AS p90, CAST(quantile_disc(d, 0.99) AS BIGINT) AS p99
FROM (SELECT category, session_end_ts - session_start_ts AS d FROM {Q.sessions_sql('shop_events', UC)})
GROUP BY category
"""


def approx_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per session-length band and category."""
    return R.approx_duration_histogram(S.sessions(_shop(spark, data_dir), UC))


APPROX_DURATION_HISTOGRAM_SQL = f"""
SELECT category,
  count(DISTINCT CASE WHEN session_end_ts - session_start_ts < 60 THEN user_id END) AS session_less_1min_cnt,
  count(DISTINCT CASE WHEN session_end_ts - session_start_ts >= 60 AND session_end_ts - session_start_ts < 300 THEN user_id END) AS session_less_5min_cnt,
  count(DISTINCT CASE WHEN session_end_ts - session_start_ts >= 300 THEN user_id END) AS session_more_5min_cnt
FROM {Q.sessions_sql('shop_events', UC)} GROUP BY category
"""


def approx_distinct_users_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact valid rows and approximate distinct users per category."""
    ev = S.valid_events(_shop(spark, data_dir), UC)
    return ev.groupBy("category").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", 0.01).cast("long").alias("approx_users"),
    )


APPROX_DISTINCT_USERS_PER_CATEGORY_SQL = f"""
SELECT category, count(*) AS events, count(DISTINCT user_id) AS approx_users
FROM {Q.valid_sql('shop_events', UC)} GROUP BY category
"""


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top 10 products per category by product-session time."""
    return R.approx_top_products(_shop(spark, data_dir))
