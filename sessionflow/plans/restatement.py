"""A published report of sessions per category and day, restated by later deliveries.

Late events can lengthen, join or open sessions, and only those of users and
categories that the delivery names. Their sessions are worked out with and
without the delivery, and the difference is added to the published figures; all
other sessions stay unread by any window. The event seconds of each delivery are
kept beside the report, so that the next one is compared with all before it. The
new figures, the changes and the delivery's name are published in one step, so a
delivery is never added twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions import epoch_date
from sessionflow.operators import sessions as S
from sessionflow.plans import sql as Q
from sessionflow.sources import fresh_path, load_table, small_tasks
from sessionflow.sources.published import newest, publish

UC = ("user_id", "category")
DAY = ("category", "session_date")
FIGURES = ("sessions", "users", "duration_sec")


def _user_days(seconds: DataFrame, sign: int = 1) -> DataFrame:
    """Figures of each user, category and day from distinct event seconds, times ``sign``."""
    sessions = S.sessions_from_valid(seconds, UC)
    days = sessions.groupBy(*UC, epoch_date("session_start_ts").alias("session_date")).agg(
        F.count("*").alias("sessions"), F.sum(F.col("session_end_ts") - F.col("session_start_ts")).alias("duration_sec")
    )
    return days.select(*DAY, *[(sign * c).cast("long").alias(n) for n, c in zip(FIGURES, (F.col("sessions"), F.lit(1), F.col("duration_sec")))])


def _seconds(events: DataFrame) -> DataFrame:
    return S.event_seconds(S.valid_events(events, UC), UC).select(*UC, "event_ts")


def _total(days: DataFrame) -> DataFrame:
    return days.groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in FIGURES])


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The published figures: ``category, session_date, sessions, users, duration_sec``."""
    return spark.read.parquet(f"{report_dir}/figures/{newest(spark, report_dir, {})[1]['figures']}")


def publish_report(spark: SparkSession, report_dir: str, events: DataFrame) -> None:
    """Start a report with the sessions of ``events``."""
    version = uuid.uuid4().hex
    with small_tasks(spark):
        _total(_user_days(_seconds(events))).write.parquet(f"{report_dir}/figures/{version}")
    publish(spark, report_dir, 0, {"figures": version, "deliveries": {}})


def restate(spark: SparkSession, report_dir: str, events: DataFrame, delivery: DataFrame, name: str) -> DataFrame:
    """Bring a report up to date with a ``delivery``, and list what changed.

    ``events`` are those that the report was started with, without later
    deliveries. The result has each figure before and after, for every category and day
    where one of them differs. A delivery that is already in the report, by its
    ``name``, changes nothing, and its changes are returned again.
    """
    number, current = newest(spark, report_dir, {})
    version = current["deliveries"].get(name)
    if version is None:
        version = uuid.uuid4().hex
        with small_tasks(spark):
            _seconds(delivery).write.parquet(f"{report_dir}/seconds/{version}")
        new, *earlier = (spark.read.parquet(f"{report_dir}/seconds/{v}") for v in (version, *current["deliveries"].values()))
        old = reduce(DataFrame.union, earlier, _seconds(events)).join(new.select(*UC).distinct(), list(UC), "left_semi")
        moved = _total(_user_days(old.union(new)).union(_user_days(old, -1))).where(" or ".join(f"{c} <> 0" for c in FIGURES))
        report = read_report(spark, report_dir)
        before = report.select(*DAY, *[F.col(c).alias(f"{c}_before") for c in FIGURES])
        changes = moved.join(before, list(DAY), "left").na.fill(0, [f"{c}_before" for c in FIGURES])
        pairs = [x for c in FIGURES for x in (F.col(f"{c}_before"), (F.col(f"{c}_before") + F.col(c)).alias(f"{c}_after"))]
        with small_tasks(spark):
            changes.select(*DAY, *pairs).write.parquet(f"{report_dir}/changes/{version}")
        changed = spark.read.parquet(f"{report_dir}/changes/{version}")
        after = changed.where("sessions_after > 0").select(*DAY, *[F.col(f"{c}_after").alias(c) for c in FIGURES])
        report.join(changed, list(DAY), "left_anti").unionByName(after).write.parquet(f"{report_dir}/figures/{version}")
        publish(spark, report_dir, number, {"figures": version, "deliveries": current["deliveries"] | {name: version}})
    return spark.read.parquet(f"{report_dir}/changes/{version}")


def restate_category_days(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """What the later delivery changes in the daily report of the main delivery."""
    events = load_table(spark, data_dir, "shop_events")
    report_dir = report_dir or fresh_path(spark, "category_days")
    if not newest(spark, report_dir, {})[0]:
        publish_report(spark, report_dir, events)
    return restate(spark, report_dir, events, load_table(spark, data_dir, "new_events"), "new_events")


def _daily_sql(table: str) -> str:
    return f"""(SELECT category, CAST(make_timestamp(session_start_ts * 1000000) AS DATE) AS session_date, count(*) AS sessions,
       count(DISTINCT user_id) AS users, CAST(sum(session_end_ts - session_start_ts) AS BIGINT) AS duration_sec
    FROM {Q.sessions_sql(table, UC)} GROUP BY ALL)"""


_BOTH = "(SELECT * FROM shop_events UNION ALL SELECT * FROM new_events)"

RESTATE_CATEGORY_DAYS_SQL = f"""
SELECT * FROM (
  SELECT category, session_date, {', '.join(f'coalesce(b.{c}, 0) AS {c}_before, coalesce(a.{c}, 0) AS {c}_after' for c in FIGURES)}
  FROM {_daily_sql('shop_events')} b FULL JOIN {_daily_sql(_BOTH)} a USING (category, session_date))
WHERE {' OR '.join(f'{c}_before <> {c}_after' for c in FIGURES)}
"""
