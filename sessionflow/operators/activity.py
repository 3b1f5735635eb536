"""Activity analytics built on sessions: per user, per category, per day or
hour, concurrency, gap tuning and heavy users.

Each function takes a session table (as made by
:func:`sessionflow.operators.sessions.sessions`) or valid events and is a
composition of aggregates and small windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions import epoch_date, epoch_hour_start, session_id
from sessionflow.operators import reports as R
from sessionflow.operators import sessions as S


def sessions_by_user(
    events: DataFrame,
    gap_seconds: int = S.GAP_SECONDS,
    split_seconds: int = S.SPLIT_SECONDS,
) -> DataFrame:
    """Sessions of each user across categories, with events and categories.

    Rows need a user, a category and a readable time. Sessions are cut on the
    user's whole timeline; the distinct ``(user, category, second)`` rows are
    then tagged with the user sessions through the bucketed range join and
    counted per session.
    """
    ev = S.valid_events(events, ("user_id", "category"))
    sess = S.sessions_from_valid(ev, ("user_id",), gap_seconds, "event_ts", split_seconds).select(
        "user_id", F.col("session_start_ts").alias("_sf_ss"), F.col("session_end_ts").alias("_sf_se")
    )
    sec = ev.groupBy("user_id", "category", "event_ts").agg(F.count(F.lit(1)).alias("_sf_n"))
    tagged = S.assign_sessions(sec, sess, ("user_id",), "event_ts", "_sf_ss", "_sf_se", split_seconds)
    return tagged.groupBy("user_id", "_sf_ss", "_sf_se").agg(
        F.sum("_sf_n").alias("event_count"),
        F.count_distinct("category").alias("category_count"),
    ).select(
        "user_id",
        F.col("_sf_ss").alias("session_start_ts"),
        F.col("_sf_se").alias("session_end_ts"),
        "event_count",
        "category_count",
    )


def user_session_summary(sessions: DataFrame) -> DataFrame:
    """Per user: sessions, events, session time, categories and activity span."""
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("event_count").cast("long").alias("events"),
        F.sum(R.duration_col()).cast("long").alias("total_duration_sec"),
        F.count_distinct("category").alias("categories"),
        F.min("session_start_ts").alias("first_event_ts"),
        F.max("session_end_ts").alias("last_event_ts"),
    )


def category_daily_sessions(sessions: DataFrame) -> DataFrame:
    """Per category and UTC day of session start: sessions, users, events, time."""
    return sessions.groupBy("category", epoch_date("session_start_ts").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.sum("event_count").cast("long").alias("events"),
        F.sum(R.duration_col()).cast("long").alias("total_duration_sec"),
    )


def single_event_session_share(sessions: DataFrame) -> DataFrame:
    """Per category, sessions holding exactly one event row, and their share."""
    out = sessions.groupBy("category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("event_count") == 1).alias("single_event_sessions"),
    )
    return out.withColumn(
        "single_event_share", (F.col("single_event_sessions") / F.col("sessions")).cast("double")
    )


def returning_users_per_category(sessions: DataFrame) -> DataFrame:
    """Per category: users, users with two or more sessions, sessions per user."""
    per_user = sessions.groupBy("category", "user_id").agg(F.count(F.lit(1)).alias("_sf_n"))
    out = per_user.groupBy("category").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("_sf_n") >= 2).alias("returning_users"),
        F.sum("_sf_n").alias("_sf_sessions"),
    )
    return out.select(
        "category", "users", "returning_users",
        (F.col("_sf_sessions") / F.col("users")).cast("double").alias("mean_sessions_per_user"),
    )


def median_duration_by_category_day(sessions: DataFrame) -> DataFrame:
    """Exact lower median session length per category and UTC start day."""
    d = sessions.select(
        "category",
        epoch_date("session_start_ts").alias("session_date"),
        R.duration_col().alias("_sf_d"),
    )
    out = R.exact_lower_quantiles(d, ["category", "session_date"], "_sf_d", {"duration_median": 0.5}, "sessions")
    return out.select("category", "session_date", "sessions", F.col("duration_median").cast("long"))


def gap_threshold_sensitivity(
    events: DataFrame,
    gaps: Sequence[int] = (60, 300, 1800, 3600),
    keys: Sequence[str] = ("user_id", "category"),
) -> DataFrame:
    """Sessions and exact lower median length per category for several gaps.

    The valid events and their distinct seconds are the same for every gap,
    so Spark reuses that shuffle across the branches.
    """
    ev = S.valid_events(events, keys)
    parts = []
    for g in gaps:
        s = S.sessions_from_valid(ev, keys, g)
        d = s.select("category", R.duration_col().alias("_sf_d"))
        q = R.exact_lower_quantiles(d, ["category"], "_sf_d", {"median_duration_sec": 0.5}, "sessions")
        parts.append(
            q.select(
                "category",
                F.lit(g).cast("int").alias("gap_seconds"),
                "sessions",
                F.col("median_duration_sec").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def heavy_users(sessions: DataFrame, n: int = 10) -> DataFrame:
    """Users ranked by valid events (ties share a rank), ranks 1 to ``n``.

    The rank filter over the whole table is planned as a group limit: each
    partition keeps its own top rows before the single final ranking.
    """
    per_user = sessions.groupBy("user_id").agg(
        F.sum("event_count").cast("long").alias("events"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("category").alias("categories"),
    )
    ranked = per_user.withColumn("user_rank", F.rank().over(Window.orderBy(F.desc("events"))).cast("int"))
    return ranked.where(F.col("user_rank") <= n)


def hourly_active_users(valid_events: DataFrame, ts_col: str = "event_ts") -> DataFrame:
    """Distinct active users and valid rows per UTC hour."""
    return valid_events.groupBy(epoch_hour_start(ts_col).alias("hour_start")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
    )


def concurrent_sessions_peak(
    sessions: DataFrame, group_col: str = "category", block_seconds: int = 86400
) -> DataFrame:
    """Per category, the most sessions open at one second and when it first happens.

    A session is open from its start to its end, both included. Each session
    adds +1 at its start and -1 one second after its end; deltas are summed
    per (category, second), and the running total is a two-level prefix sum:
    within each ``block_seconds`` block, plus the totals of earlier blocks.
    No window ever holds more than one block of one category.
    """
    edge = F.explode(
        F.array(
            F.struct(F.col("session_start_ts").alias("t"), F.lit(1).alias("d")),
            F.struct((F.col("session_end_ts") + 1).alias("t"), F.lit(-1).alias("d")),
        )
    )
    deltas = sessions.select(group_col, edge.alias("_sf_x")).select(
        group_col, F.col("_sf_x.t").alias("_sf_t"), F.col("_sf_x.d").alias("_sf_d")
    )
    per_sec = deltas.groupBy(group_col, "_sf_t").agg(F.sum("_sf_d").alias("_sf_d"))
    per_sec = per_sec.withColumn("_sf_blk", F.floor(F.col("_sf_t") / block_seconds))
    w = Window.partitionBy(group_col, "_sf_blk").orderBy("_sf_t")
    per_sec = per_sec.withColumn("_sf_local", F.sum("_sf_d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = per_sec.groupBy(group_col, "_sf_blk").agg(F.sum("_sf_d").alias("_sf_tot"))
    blocks = blocks.withColumn(
        "_sf_off",
        F.coalesce(
            F.sum("_sf_tot").over(
                Window.partitionBy(group_col).orderBy("_sf_blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_sf_tot")
    opened = per_sec.join(blocks, on=[group_col, "_sf_blk"], how="inner").select(
        group_col, "_sf_t", (F.col("_sf_local") + F.col("_sf_off")).alias("_sf_open")
    )
    # The greatest (open, -second) pair gives the peak and its first second.
    best = opened.groupBy(group_col).agg(F.max(F.struct(F.col("_sf_open").alias("o"), (-F.col("_sf_t")).alias("nt"))).alias("_sf_m")
    )
    return best.select(
        group_col,
        F.col("_sf_m.o").cast("long").alias("peak_sessions"),
        (-F.col("_sf_m.nt")).cast("long").alias("peak_at"),
    )


FUNNEL_STEPS = ("page_view", "add_to_cart", "checkout_start", "purchase")
FUNNEL_COLUMNS = ("viewed", "carted", "checked_out", "purchased")


def session_funnel(
    events: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    names: Sequence[str] = FUNNEL_COLUMNS,
    keys: Sequence[str] = ("user_id", "category"),
    gap_seconds: int = S.GAP_SECONDS,
    split_seconds: int = S.SPLIT_SECONDS,
) -> DataFrame:
    """Per category, sessions and how many contain each funnel step and all before it.

    A session reaches step ``k`` when it holds at least one event of every
    step up to ``k`` (order inside the session is not required).
    ``purchase_rate`` is the share of sessions reaching the last step. The
    event types are reduced to one flag row per ``(keys, second)`` before
    they are matched to sessions, and flags are combined by aggregates.
    """
    k = list(keys)
    ev = S.valid_events(events, k)
    sess = S.sessions_from_valid(ev, k, gap_seconds, "event_ts", split_seconds).select(
        *k, F.col("session_start_ts").alias("_sf_ss"), F.col("session_end_ts").alias("_sf_se")
    )
    flags = ev.groupBy(*k, "event_ts").agg(
        *[F.max((F.col("event_type") == step).cast("int")).alias(f"_sf_f{i}") for i, step in enumerate(steps)]
    )
    tagged = S.assign_sessions(flags, sess, k, "event_ts", "_sf_ss", "_sf_se", split_seconds)
    per_session = tagged.groupBy(*k, "_sf_ss").agg(
        *[F.coalesce(F.max(f"_sf_f{i}"), F.lit(0)).alias(f"_sf_f{i}") for i in range(len(steps))]
    )
    reached = []
    cond = F.lit(True)
    for i in range(len(steps)):
        cond = cond & (F.col(f"_sf_f{i}") == 1)
        reached.append(F.count_if(cond).alias(names[i]))
    out = per_session.groupBy("category").agg(F.count(F.lit(1)).alias("sessions"), *reached)
    return out.withColumn("purchase_rate", (F.col(names[-1]) / F.col("sessions")).cast("double"))


def ordered_session_funnel(
    events: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    keys: Sequence[str] = ("user_id", "category"),
    gap_seconds: int = S.GAP_SECONDS,
    split_seconds: int = S.SPLIT_SECONDS,
) -> DataFrame:
    """Per category, sessions that go through the funnel's steps in time order.

    A session reaches a step when events can be picked from it, one per step
    up to that one, none earlier than the pick before; the same second counts
    as in order. Each hour of a session is first reduced to where it leads
    from every step, and these short lists are then followed in time order, so
    no task holds all events of a long session. Categories without any funnel
    event have zeros and a null ``purchase_rate``.
    """
    k = list(keys)
    ev = S.valid_events(events, k)
    sess = S.sessions_from_valid(ev, k, gap_seconds, "event_ts", split_seconds).select(
        *k, F.col("session_start_ts").alias("_sf_ss"), F.col("session_end_ts").alias("_sf_se")
    )
    number = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col("event_type")).cast("int")
    step = F.when(number > 0, number)
    seen = ev.select(*k, "event_ts", step.alias("_sf_step")).distinct()
    tagged = S.assign_sessions(seen, sess, k, "event_ts", "_sf_ss", "_sf_se", split_seconds)
    hour = F.floor(F.col("event_ts") / split_seconds)
    picks = F.array_sort(F.collect_set(F.when(F.col("_sf_step").isNotNull(), F.struct("event_ts", "_sf_step"))))
    hours = tagged.groupBy(*k, "_sf_ss", hour.alias("_sf_hour")).agg(picks.alias("_sf_picks"))

    def follow(done: Column) -> Column:
        return F.aggregate("_sf_picks", done, lambda n, e: F.when(e["_sf_step"] == n + 1, n + 1).otherwise(n))

    leads = F.array(*[follow(F.lit(i)) for i in range(len(steps) + 1)])
    per_session = hours.select(*k, "_sf_ss", F.struct("_sf_hour", leads.alias("to")).alias("_sf_h")).groupBy(*k, "_sf_ss").agg(
        F.array_sort(F.collect_list("_sf_h")).alias("_sf_hours")
    )
    reached = F.aggregate("_sf_hours", F.lit(0), lambda n, h: F.get(h["to"], n))
    names = [f"{s}_sessions" for s in steps]
    out = per_session.select("category", reached.alias("_sf_n")).groupBy("category").agg(
        *[F.count_if(F.col("_sf_n") > i).alias(name) for i, name in enumerate(names)]
    )
    first = F.col(names[0])
    return out.withColumn("purchase_rate", F.when(first > 0, F.col(names[-1]) / first).cast("double"))


def category_transitions(sessions: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Per ordered pair of categories, sessions followed by one in the other category.

    A session is followed when the same user starts a session there after its
    end, by at most ``within_seconds``; it counts once per pair. Time is cut
    into blocks of that length. A following start then lies in the block of the
    end, where the last start decides, or in the next one, where the first
    start does, so a session meets one row per category however many follow.
    """
    block = F.floor(F.col("session_start_ts") / within_seconds)
    starts = sessions.groupBy("user_id", F.col("category").alias("to_category"), block.alias("_sf_b")).agg(
        F.min("session_start_ts").alias("_sf_first"), F.max("session_start_ts").alias("_sf_last")
    )
    none = F.lit(None).cast("long")
    views = F.explode(F.array(
        F.struct(F.col("_sf_b").alias("b"), F.col("_sf_last").alias("here"), none.alias("next")),
        F.struct((F.col("_sf_b") - 1).alias("b"), none.alias("here"), F.col("_sf_first").alias("next")),
    ))
    near = starts.select("user_id", "to_category", views.alias("_sf_v")).groupBy(
        "user_id", "to_category", F.col("_sf_v.b").alias("_sf_b")
    ).agg(F.max("_sf_v.here").alias("_sf_here"), F.min("_sf_v.next").alias("_sf_next"))
    end = F.col("session_end_ts")
    ends = sessions.select(
        "user_id", F.col("category").alias("from_category"), end, F.floor(end / within_seconds).alias("_sf_b")
    )
    followed = (F.col("_sf_here") > end) | (F.col("_sf_next") <= end + within_seconds)
    return (
        ends.join(near, ["user_id", "_sf_b"])
        .where((F.col("from_category") != F.col("to_category")) & followed)
        .groupBy("from_category", "to_category")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def abandoned_carts(
    events: DataFrame, keys: Sequence[str] = ("user_id", "category"), gap_seconds: int = S.GAP_SECONDS
) -> DataFrame:
    """Products put in the cart and, since then, neither taken out nor bought.

    One row per keys and product, with the second it was last added and the
    session that holds it. A removal or purchase in the same second counts as
    later. Rows without a product belong to sessions but not to carts.
    """
    k = list(keys)
    ev = S.valid_events(events, k)
    added = F.max(F.when(F.col("event_type") == "add_to_cart", F.col("event_ts")))
    gone = F.max(F.when(F.col("event_type").isin("remove_from_cart", "purchase"), F.col("event_ts")))
    carts = ev.where(F.col("product").isNotNull()).groupBy(*k, "product").agg(
        added.alias("added_ts"), gone.alias("_sf_gone")
    ).where("added_ts > coalesce(_sf_gone, added_ts - 1)")
    tagged = S.assign_sessions(carts, S.sessions_from_valid(ev, k, gap_seconds), k, "added_ts")
    return tagged.select(
        *k, "product", "added_ts", session_id(k, "session_start_ts").alias("session_id"), "session_end_ts"
    )


def user_retention(active: DataFrame) -> DataFrame:
    """Per first day and days since, the share of that day's new users who are active again.

    ``active`` has ``user_id`` and ``active_date``; repeats change nothing. A
    user has one row a day at most, so the window per user is short.
    """
    days = active.select("user_id", "active_date").distinct()
    first = F.min("active_date").over(Window.partitionBy("user_id"))
    counts = days.withColumn("cohort_date", first).groupBy(
        "cohort_date", F.date_diff("active_date", "cohort_date").alias("day_number")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    # Every user of a cohort is active on its day 0.
    cohort = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return counts.withColumn("cohort_users", cohort).select(
        "cohort_date", "day_number", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


__all__ = [
    "abandoned_carts",
    "category_daily_sessions",
    "category_transitions",
    "concurrent_sessions_peak",
    "gap_threshold_sensitivity",
    "heavy_users",
    "hourly_active_users",
    "median_duration_by_category_day",
    "ordered_session_funnel",
    "returning_users_per_category",
    "session_funnel",
    "sessions_by_user",
    "single_event_session_share",
    "user_retention",
    "user_session_summary",
]
