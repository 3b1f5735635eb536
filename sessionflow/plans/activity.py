"""Activity analytics jobs, most of them over the main event delivery (``shop_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions import epoch_date
from sessionflow.operators import activity as A
from sessionflow.operators import journeys as J
from sessionflow.operators import sessions as S
from sessionflow.plans import sql as Q
from sessionflow.sources import load_table

UC = ("user_id", "category")


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sessions(load_table(spark, data_dir, "shop_events"), UC)


def sessions_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each user across all categories."""
    return A.sessions_by_user(load_table(spark, data_dir, "shop_events"))


SESSIONS_BY_USER_SQL = f"""
SELECT user_id, min(event_ts) AS session_start_ts, max(event_ts) AS session_end_ts,
       count(*) AS event_count, count(DISTINCT category) AS category_count
FROM (SELECT *, sum(CASE WHEN g IS NULL OR g > 300 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_ts) AS sn
      FROM (SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS g
            FROM {Q.valid_sql('shop_events', UC)}))
GROUP BY user_id, sn
"""


def user_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: sessions, events, session time, categories, activity span."""
    return A.user_session_summary(_sessions(spark, data_dir))


USER_SESSION_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS sessions, CAST(sum(event_count) AS BIGINT) AS events,
       CAST(sum(session_end_ts - session_start_ts) AS BIGINT) AS total_duration_sec,
       count(DISTINCT category) AS categories, min(session_start_ts) AS first_event_ts,
       max(session_end_ts) AS last_event_ts
FROM {Q.sessions_sql('shop_events', UC)} GROUP BY user_id
"""


def category_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and day: sessions started, users, events, session time."""
    return A.category_daily_sessions(_sessions(spark, data_dir))


CATEGORY_DAILY_SESSIONS_SQL = f"""
SELECT category, CAST(make_timestamp(session_start_ts * 1000000) AS DATE) AS session_date,
       count(*) AS sessions, count(DISTINCT user_id) AS distinct_users,
       CAST(sum(event_count) AS BIGINT) AS events,
       CAST(sum(session_end_ts - session_start_ts) AS BIGINT) AS total_duration_sec
FROM {Q.sessions_sql('shop_events', UC)} GROUP BY ALL
"""


def single_event_session_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the share of sessions that hold one event row."""
    return A.single_event_session_share(_sessions(spark, data_dir))


SINGLE_EVENT_SESSION_SHARE_SQL = f"""
SELECT category, count(*) AS sessions, count(*) FILTER (WHERE event_count = 1) AS single_event_sessions,
       CAST(count(*) FILTER (WHERE event_count = 1) AS DOUBLE) / count(*) AS single_event_share
FROM {Q.sessions_sql('shop_events', UC)} GROUP BY category
"""


def returning_users_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: users with one session and users who came back."""
    return A.returning_users_per_category(_sessions(spark, data_dir))


RETURNING_USERS_PER_CATEGORY_SQL = f"""
SELECT category, count(*) AS users, count(*) FILTER (WHERE n >= 2) AS returning_users,
       CAST(sum(n) AS DOUBLE) / count(*) AS mean_sessions_per_user
FROM (SELECT category, user_id, count(*) AS n FROM {Q.sessions_sql('shop_events', UC)} GROUP BY ALL)
GROUP BY category
"""


def median_duration_by_category_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median session length per category and start day."""
    return A.median_duration_by_category_day(_sessions(spark, data_dir))


MEDIAN_DURATION_BY_CATEGORY_DAY_SQL = f"""
SELECT category, CAST(make_timestamp(session_start_ts * 1000000) AS DATE) AS session_date,
       count(*) AS sessions, {Q.lower_median_sql('session_end_ts - session_start_ts')} AS duration_median
FROM {Q.sessions_sql('shop_events', UC)} GROUP BY ALL
"""


def gap_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and median length per category for gaps of 1, 5, 30, 60 min."""
    return A.gap_threshold_sensitivity(load_table(spark, data_dir, "shop_events"))


GAP_THRESHOLD_SENSITIVITY_SQL = " UNION ALL ".join(
    f"""SELECT category, CAST({g} AS INTEGER) AS gap_seconds, count(*) AS sessions,
       {Q.lower_median_sql('session_end_ts - session_start_ts')} AS median_duration_sec
FROM {Q.sessions_sql('shop_events', UC, g)} GROUP BY category"""
    for g in (60, 300, 1800, 3600)
)


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 users by valid events, ties kept, with sessions and categories."""
    return A.heavy_users(_sessions(spark, data_dir))


HEAVY_USERS_SQL = f"""
SELECT * FROM (
  SELECT user_id, CAST(sum(event_count) AS BIGINT) AS events, count(*) AS sessions,
         count(DISTINCT category) AS categories,
         CAST(rank() OVER (ORDER BY sum(event_count) DESC) AS INTEGER) AS user_rank
  FROM {Q.sessions_sql('shop_events', UC)} GROUP BY user_id)
WHERE user_rank <= 10
"""


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and valid rows per UTC hour."""
    return A.hourly_active_users(S.valid_events(load_table(spark, data_dir, "shop_events"), UC))


HOURLY_ACTIVE_USERS_SQL = f"""
SELECT make_timestamp((event_ts // 3600) * 3600 * 1000000) AS hour_start,
       count(DISTINCT user_id) AS active_users, count(*) AS events
FROM {Q.valid_sql('shop_events', UC)} GROUP BY ALL
"""


def concurrent_sessions_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the most sessions open at one second, and the first such second."""
    return A.concurrent_sessions_peak(_sessions(spark, data_dir))


CONCURRENT_SESSIONS_PEAK_SQL = f"""
WITH s AS {Q.sessions_sql('shop_events', UC)},
d AS (SELECT category, t, sum(x) AS x FROM (
        SELECT category, session_start_ts AS t, 1 AS x FROM s
        UNION ALL SELECT category, session_end_ts + 1 AS t, -1 AS x FROM s) GROUP BY ALL),
o AS (SELECT category, t, sum(x) OVER (PARTITION BY category ORDER BY t) AS open FROM d)
SELECT category, CAST(max(open) AS BIGINT) AS peak_sessions,
       CAST(arg_min(t, struct_pack(neg := -open, t := t)) AS BIGINT) AS peak_at
FROM o GROUP BY category
"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, sessions reaching view, cart, checkout and purchase."""
    return A.session_funnel(load_table(spark, data_dir, "shop_events"))


SESSION_FUNNEL_SQL = f"""
SELECT category, count(*) AS sessions,
  count(*) FILTER (WHERE v) AS viewed,
  count(*) FILTER (WHERE v AND c) AS carted,
  count(*) FILTER (WHERE v AND c AND k) AS checked_out,
  count(*) FILTER (WHERE v AND c AND k AND p) AS purchased,
  CAST(count(*) FILTER (WHERE v AND c AND k AND p) AS DOUBLE) / count(*) AS purchase_rate
FROM (SELECT category, user_id, s_start,
        coalesce(bool_or(event_type = 'page_view'), false) AS v,
        coalesce(bool_or(event_type = 'add_to_cart'), false) AS c,
        coalesce(bool_or(event_type = 'checkout_start'), false) AS k,
        coalesce(bool_or(event_type = 'purchase'), false) AS p
      FROM {Q.tagged_sql('shop_events', UC)} GROUP BY ALL)
GROUP BY category
"""


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, sessions going from view to cart, checkout and purchase in time order."""
    return A.ordered_session_funnel(load_table(spark, data_dir, "shop_events"))


def _next_pick_sql(before: str, number: int, step: str) -> str:
    """Add ``t<number>``, each session's first ``step`` at or after its previous pick."""
    return f"""SELECT p.*, (SELECT min(t.event_ts) FROM t WHERE t.user_id = p.user_id AND t.category = p.category
        AND t.s_start = p.s_start AND t.event_type = '{step}' AND t.event_ts >= p.t{number - 1}) AS t{number}
    FROM {before} p"""


ORDERED_SESSION_FUNNEL_SQL = f"""
WITH t AS {Q.tagged_sql('shop_events', UC)},
p0 AS (SELECT DISTINCT user_id, category, s_start, s_start AS t0 FROM t),
p1 AS ({_next_pick_sql('p0', 1, 'page_view')}), p2 AS ({_next_pick_sql('p1', 2, 'add_to_cart')}),
p3 AS ({_next_pick_sql('p2', 3, 'checkout_start')}), p4 AS ({_next_pick_sql('p3', 4, 'purchase')})
SELECT category, count(t1) AS page_view_sessions, count(t2) AS add_to_cart_sessions,
       count(t3) AS checkout_start_sessions, count(t4) AS purchase_sessions,
       CAST(count(t4) AS DOUBLE) / nullif(count(t1), 0) AS purchase_rate
FROM p4 GROUP BY category
"""


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a session in one category is followed within an hour by one in another."""
    return A.category_transitions(_sessions(spark, data_dir))


CATEGORY_TRANSITIONS_SQL = f"""
WITH s AS {Q.sessions_sql('shop_events', UC)}
SELECT a.category AS from_category, b.category AS to_category, count(DISTINCT a.session_id) AS transitions
FROM s a JOIN s b ON a.user_id = b.user_id AND a.category <> b.category
  AND b.session_start_ts > a.session_end_ts AND b.session_start_ts <= a.session_end_ts + 3600
GROUP BY ALL
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in carts, with the session they were last added in."""
    return A.abandoned_carts(load_table(spark, data_dir, "shop_events"))


ABANDONED_CARTS_SQL = f"""
WITH t AS {Q.tagged_sql('shop_events', UC)}
SELECT user_id, category, product, max(event_ts) AS added_ts,
       '#' || user_id || '#' || category || '#' || CAST(arg_max(s_start, event_ts) AS VARCHAR) AS session_id,
       arg_max(s_end, event_ts) AS session_end_ts
FROM t WHERE product IS NOT NULL AND event_type = 'add_to_cart' AND NOT EXISTS (
  SELECT 1 FROM t g WHERE g.user_id = t.user_id AND g.category = t.category AND g.product = t.product
    AND g.event_type IN ('remove_from_cart', 'purchase') AND g.event_ts >= t.event_ts)
GROUP BY user_id, category, product
"""


def _active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, active_date`` from stored sessions and both deliveries, with repeats."""
    stored = load_table(spark, data_dir, "prior_sessions")
    seconds = [S.valid_events(load_table(spark, data_dir, t), UC).select("user_id", "event_ts") for t in ("shop_events", "new_events")]
    seconds += [stored.select("user_id", F.col(c).alias("event_ts")) for c in ("session_start_ts", "session_end_ts")]
    active = [s.select("user_id", epoch_date("event_ts").alias("active_date")) for s in seconds]
    return active[0].unionByName(active[1]).unionByName(active[2]).unionByName(active[3])


def daily_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new users active on later days, over stored sessions and both deliveries."""
    return A.user_retention(_active_days(spark, data_dir))


_ACTIVE_DAYS_SQL = f"""seconds AS (
  SELECT user_id, event_ts FROM {Q.valid_sql('shop_events', UC)} UNION SELECT user_id, event_ts FROM {Q.valid_sql('new_events', UC)}
  UNION SELECT user_id, session_start_ts FROM prior_sessions UNION SELECT user_id, session_end_ts FROM prior_sessions),
days AS (SELECT DISTINCT user_id, CAST(make_timestamp(event_ts * 1000000) AS DATE) AS d FROM seconds)"""

DAILY_USER_RETENTION_SQL = f"""
WITH {_ACTIVE_DAYS_SQL},
cohorts AS (SELECT user_id, min(d) AS cohort_date FROM days GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY cohort_date)
SELECT cohort_date, CAST(d - cohort_date AS INTEGER) AS day_number, cohort_users, count(*) AS active_users,
       CAST(count(*) AS DOUBLE) / cohort_users AS retention
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date) GROUP BY cohort_date, d, cohort_users
"""


def time_to_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users who are back after each number of days, over stored sessions and both deliveries."""
    return J.time_to_return(_active_days(spark, data_dir))


TIME_TO_RETURN_SQL = f"""
WITH {_ACTIVE_DAYS_SQL},
ranked AS (SELECT user_id, d, row_number() OVER (PARTITION BY user_id ORDER BY d) AS place FROM days),
waits AS (SELECT a.user_id, CAST(coalesce(b.d, (SELECT max(d) FROM days)) - a.d AS INTEGER) AS wait, b.d IS NOT NULL AS back
          FROM ranked a LEFT JOIN ranked b ON a.user_id = b.user_id AND b.place = 2 WHERE a.place = 1),
steps AS (SELECT wait AS day_number, (SELECT count(*) FROM waits o WHERE o.wait >= w.wait) AS at_risk, count(*) AS returned
          FROM waits w WHERE back GROUP BY wait)
SELECT *, 1 - (SELECT product(1 - o.returned / o.at_risk) FROM steps o WHERE o.day_number <= s.day_number) AS return_share FROM steps s
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each category adds to the main delivery's purchases."""
    return J.purchase_attribution(J.session_steps(load_table(spark, data_dir, "shop_events")).checkpoint())


def traffic_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours at which a category's traffic moved to a new level in the main delivery."""
    return J.traffic_level_shifts(load_table(spark, data_dir, "shop_events"))


def frequent_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event sequences that many user-and-category sessions of the main delivery share."""
    return J.frequent_session_paths(load_table(spark, data_dir, "shop_events"))
