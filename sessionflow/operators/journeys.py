"""How users move between categories and events, when they return, and when traffic changes its level."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.operators import sessions as S
from sessionflow.sources.tables import shared_dir

UC = ("user_id", "category")

#: Categories that purchases can be attributed to; the chances of all steps between them are solved for in one place.
MOST_CATEGORIES = 4096

# Python workers need not have this package installed: its code goes with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def time_to_return(active: DataFrame) -> DataFrame:
    """Share of users who are back after each number of days, by the Kaplan-Meier estimate.

    ``active`` has ``user_id`` and ``active_date``; repeats change nothing. Users
    without a second day count as at risk for as long as they were observed, up
    to the last date of any user. One row per number of days after which someone
    returned.
    """
    days = active.where("user_id is not null and active_date is not null").select("user_id", "active_date").distinct()
    first = F.min("active_date").over(Window.partitionBy("user_id"))
    later = F.when(F.col("active_date") > F.col("_sf_first"), F.col("active_date"))
    users = days.withColumn("_sf_first", first).groupBy("user_id", "_sf_first").agg(F.min(later).alias("_sf_second"))
    last = F.lit(days.agg(F.max("active_date")).first()[0]).cast("date")
    waits = users.select(F.date_diff(F.coalesce("_sf_second", last), "_sf_first").alias("day_number"), F.col("_sf_second").isNotNull().alias("_sf_back"))
    counts = waits.groupBy("day_number").agg(F.count(F.lit(1)).alias("_sf_n"), F.count_if("_sf_back").alias("returned"))
    # From here on there is one row a day.
    at_risk = F.sum("_sf_n").over(Window.orderBy(F.desc("day_number")))
    share = 1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("day_number"))
    return counts.withColumn("at_risk", at_risk).where("returned > 0").select("day_number", "at_risk", "returned", share.alias("return_share"))


def session_steps(events: DataFrame, gap_seconds: int = S.GAP_SECONDS) -> DataFrame:
    """``from_category, to_category, bought, steps``: how often a user's session in a category follows one in another.

    Sessions are ordered by start, then category. ``from_category`` is null for
    a user's first session and for the first after one with a purchase;
    ``bought`` tells whether the session in ``to_category`` has a purchase. A
    session looks for the one before it among those of its day, and the first of
    a day at the last of an earlier day, so no task orders all of a user's sessions.
    """
    ev = S.valid_events(events, UC)
    sessions = S.sessions_from_valid(ev, UC, gap_seconds).select(*UC, "session_start_ts", "session_end_ts")
    purchases = ev.where("event_type = 'purchase'").select(*UC, "event_ts").distinct()
    bought = S.assign_sessions(purchases, sessions, UC, "event_ts").select(*UC, "session_start_ts", F.lit(True).alias("bought")).distinct()
    sessions = sessions.join(bought, [*UC, "session_start_ts"], "left").select(
        *UC, "session_start_ts", F.coalesce("bought", F.lit(False)).alias("bought"), F.floor(F.col("session_start_ts") / 86400).alias("_sf_day")
    )
    place, this = F.struct("session_start_ts", "category"), F.struct("category", "bought")
    days = sessions.groupBy("user_id", "_sf_day").agg(F.max_by(this, place).alias("_sf_last"))
    before_day = days.select("user_id", "_sf_day", F.lag("_sf_last").over(Window.partitionBy("user_id").orderBy("_sf_day")).alias("_sf_earlier"))
    before = F.lag(this).over(Window.partitionBy("user_id", "_sf_day").orderBy("session_start_ts", "category"))
    steps = sessions.withColumn("_sf_before", before).join(before_day, ["user_id", "_sf_day"])
    steps = steps.withColumn("_sf_before", F.coalesce("_sf_before", "_sf_earlier"))
    origin = F.when(~F.col("_sf_before.bought"), F.col("_sf_before.category"))
    return steps.groupBy(origin.alias("from_category"), F.col("category").alias("to_category"), "bought").agg(F.count(F.lit(1)).alias("steps"))


def purchase_attribution(steps: DataFrame) -> DataFrame:
    """``category, removal_effect, attributed_purchases`` from ``session_steps``.

    Steps between categories form a Markov chain that ends in a purchase or in
    none. A category's removal effect is the share of purchases that are lost if
    every step into it leads to none; purchases are shared out in proportion.
    Both are null if nobody purchases. The chain has one number for each pair of
    categories and is solved in one place; more than ``MOST_CATEGORIES``
    categories are an error.
    """
    names = [r[0] for r in steps.select("to_category").distinct().orderBy("to_category").limit(MOST_CATEGORIES + 1).collect()]
    if len(names) > MOST_CATEGORIES:
        raise ValueError(f"purchases can't be attributed to more than {MOST_CATEGORIES} categories")
    number = {name: i for i, name in enumerate(names)}
    n = len(names)
    start, between, bought, total = np.zeros(n), np.zeros((n, n)), np.zeros(n), np.zeros(n)
    for r in steps.toLocalIterator():
        to = number[r.to_category]
        total[to] += r.steps
        bought[to] += r.steps * r.bought
        if r.from_category is None:
            start[to] += r.steps
        else:
            between[number[r.from_category], to] += r.steps
    effect = np.zeros(n)
    if bought.sum():
        visits = np.linalg.inv(np.eye(n) - between / total[:, None])  # expected visits from one category to another
        reaches = visits @ (bought / total)  # chance of a purchase from each category
        arrives = (start / start.sum()) @ visits / visits.diagonal()  # chance of ever coming to each category
        effect = arrives * reaches / (start / start.sum() @ reaches)
    rows = [(name, float(e), float(bought.sum() * e / effect.sum())) if bought.sum() else (name, None, None) for name, e in zip(names, effect)]
    return steps.sparkSession.createDataFrame(rows, "category string, removal_effect double, attributed_purchases double")


def level_cuts(values: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series so that squared distances from each run's mean plus ``penalty`` per cut are least.

    Among equal totals the fewest cuts count, then the earliest. The best way to
    cut what follows each place is worked out from the end.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values * values))
    best, cuts, follow = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    for at in range(n - 1, -1, -1):
        ends = np.arange(at + 1, n + 1)
        total = squares[ends] - squares[at] - (sums[ends] - sums[at]) ** 2 / (ends - at) + best[ends] + penalty * (ends < n)
        least = total.min()
        equal = np.flatnonzero(total <= least + 1e-9 * max(1.0, squares[n]))
        count = cuts[ends[equal]] + (ends[equal] < n)
        chosen = equal[np.argmin(count)]
        best[at], cuts[at], follow[at] = total[chosen], count.min(), ends[chosen]
    found, at = [], follow[0] if n else n
    while at < n:
        found.append(int(at))
        at = follow[at]
    return found


def traffic_level_shifts(events: DataFrame) -> DataFrame:
    """``category, shift_start, rows_per_hour_before, rows_per_hour_after``: hours at which a category's traffic moved to a new level.

    A series has one value for each hour with any valid row. Each cut must
    pay for twice the series' usual variance times the logarithm of its length.
    A task holds the hourly counts of one category, never its events.
    """
    counts = S.valid_events(events, UC).groupBy("category", F.floor(F.col("event_ts") / 3600).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    shared_dir(events.sparkSession)
    counts = counts.checkpoint()
    hours = [r.hour for r in counts.select("hour").distinct().orderBy("hour").collect()]  # one number for each hour of the log
    series = counts.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("counts"))

    def shifts(batches):
        for frame in batches:
            rows = []
            for category, found in zip(frame["category"], frame["counts"]):
                found = dict(found)
                values = np.array([found.get(h, 0) for h in hours], float)
                steps = np.diff(values)
                variance = max((steps @ steps) / len(steps) / 2 if len(steps) else 0.0, 1.0)
                edges = [0, *level_cuts(values, 2 * variance * math.log(len(values))), len(values)]
                means = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
                rows += [(category, hours[at], before, after) for at, before, after in zip(edges[1:-1], means, means[1:])]
            yield pd.DataFrame(rows, columns=["category", "hour", "before", "after"])

    found = series.mapInPandas(shifts, "category string, hour long, before double, after double")
    return found.select("category", F.timestamp_seconds(F.col("hour") * 3600).alias("shift_start"), F.col("before").alias("rows_per_hour_before"), F.col("after").alias("rows_per_hour_after"))


def frequent_session_paths(events: DataFrame, keys: Sequence[str] = UC, percent: int = 2, gap_seconds: int = S.GAP_SECONDS) -> DataFrame:
    """``path, sessions, share``: sequences of two or more event types that at least ``percent`` of all sessions take.

    Each event of a path lies in a later second than the one before; others may
    lie between. Paths have no greatest length. Spark's PrefixSpan grows them
    from their frequent beginnings.
    """
    from pyspark.ml.fpm import PrefixSpan

    k = list(keys)
    ev = S.valid_events(events, k)
    shared_dir(events.sparkSession)
    sessions = S.sessions_from_valid(ev, k, gap_seconds).select(*k, "session_start_ts", "session_end_ts").checkpoint()
    seconds = ev.where("event_type is not null").groupBy(*k, "event_ts").agg(F.collect_set("event_type").alias("_sf_types"))
    tagged = S.assign_sessions(seconds, sessions, k, "event_ts")
    lists = tagged.groupBy(*k, "session_start_ts").agg(F.array_sort(F.collect_list(F.struct("event_ts", "_sf_types"))).alias("_sf_x"))
    lists = lists.select(F.col("_sf_x._sf_types").alias("sequence")).checkpoint()
    total, given = sessions.count(), lists.count()
    least = max(-(-percent * total // 100), 1)
    found = PrefixSpan(minSupport=min((least - 0.5) / max(given, 1), 1.0), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(lists)
    paths = found.where(f"size(sequence) > 1 and forall(sequence, x -> size(x) = 1) and freq >= {least}")
    return paths.select(F.array_join(F.flatten("sequence"), " > ").alias("path"), F.col("freq").alias("sessions"), (F.col("freq") / total).alias("share"))
