"""Session figures as they stood after each day of arrivals.

Events that arrive late lengthen, join and open sessions, so a day's figures move
for some time after it. Knowing fewer events can only split sessions, never join
them; a session of all events therefore holds everything that its parts ever had
to do with each other. Its state is worked out anew only for the days on which
something arrived for it, and all other days keep the state before them. The
work grows with the events and how scattered they arrive, not with the days on record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions import epoch_date
from sessionflow.operators import sessions as S
from sessionflow.sources import fresh_path, small_tasks

UC = ("user_id", "category")

#: End of a state that no later arrival replaces.
_NEVER = "date '9999-12-31'"


def session_states(seconds: DataFrame, gap_seconds: int = S.GAP_SECONDS) -> DataFrame:
    """Every session that was ever known, with the arrival days for which it stood.

    ``seconds`` has distinct event seconds (``user_id, category, event_ts``) and the
    day ``known_on`` on which each first arrived. A session stood from ``as_of`` until
    the day before ``until``; one that arrivals left as it was may come in several rows.
    """
    whole = S.sessions_from_valid(seconds, UC, gap_seconds)
    whole = whole.select(*UC, F.col("session_start_ts").alias("whole_start"), F.col("session_end_ts").alias("whole_end"))
    parts = S.assign_sessions(seconds, whole, UC, "event_ts", "whole_start", "whole_end").drop("whole_end")
    key = [*UC, "whole_start"]
    later = F.lead("known_on").over(Window.partitionBy(*key).orderBy("known_on"))
    states = parts.select(*key, "known_on").distinct().select(*key, F.col("known_on").alias("as_of"), F.coalesce(later, F.expr(_NEVER)).alias("until"))
    known = parts.join(states, key).where("known_on <= as_of")
    return S.sessions_from_valid(known, [*key, "as_of", "until"], gap_seconds)


def figures_as_known(events: DataFrame, gap_seconds: int = S.GAP_SECONDS) -> DataFrame:
    """Per arrival day and session day: sessions, distinct users and seconds, from what had arrived by then.

    ``events`` has ``user_id, category, event_time, received_at``; rows that can't be
    used, or without ``received_at``, are left out. A day without a known session has no row.
    """
    spark = events.sparkSession
    received = epoch_date(F.floor(F.unix_micros("received_at") / 1_000_000))
    valid = S.valid_events(events.where("received_at is not null"), UC).select(*UC, "event_ts", received.alias("known_on"))
    path = fresh_path(spark, "known-seconds")
    with small_tasks(spark):
        valid.groupBy(*UC, "event_ts").agg(F.min("known_on").alias("known_on")).write.parquet(path)
    # One value for each day of arrivals.
    days = sorted(r[0] for r in valid.select("known_on").distinct().collect())

    length = F.col("session_end_ts") - F.col("session_start_ts")
    moves = F.array(
        F.struct(F.col("as_of").alias("day"), F.lit(1).alias("sessions"), length.alias("duration_sec")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("sessions"), (-length).alias("duration_sec")),
    )
    moved = session_states(spark.read.parquet(path), gap_seconds).select("user_id", epoch_date("session_start_ts").alias("session_date"), F.inline(moves))
    by_user = moved.groupBy("user_id", "session_date", "day").agg(F.sum("sessions").alias("sessions"), F.sum("duration_sec").alias("duration_sec"))
    had = F.sum("sessions").over(Window.partitionBy("user_id", "session_date").orderBy("day"))
    users = (had > 0).cast("long") - (had - F.col("sessions") > 0).cast("long")
    total = by_user.withColumn("distinct_users", users).groupBy("session_date", "day").agg(
        *[F.sum(c).alias(c) for c in ("sessions", "distinct_users", "duration_sec")]
    )
    # A row for each session day and arrival day, so all that follows is small.
    path = fresh_path(spark, "moved-figures")
    with small_tasks(spark):
        total.write.parquet(path)
    total = spark.read.parquet(path)
    by_day = Window.partitionBy("session_date").orderBy("day")
    standing = total.select(
        "session_date", "day", F.lead("day").over(by_day).alias("next"), *[F.sum(c).over(by_day).alias(c) for c in ("sessions", "distinct_users", "duration_sec")]
    ).where("sessions > 0")
    on_record = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    held = F.filter(on_record, lambda d: (d >= F.col("day")) & (d < F.coalesce("next", F.expr(_NEVER))))
    return standing.select(F.explode(held).alias("as_of_date"), "session_date", "sessions", "distinct_users", "duration_sec")
