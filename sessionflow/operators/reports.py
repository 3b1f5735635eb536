"""Session reports: durations, length bands, medians, histograms, top products.

Every report takes a session table (``session_start_ts`` and
``session_end_ts`` as epoch seconds) and is a plain aggregate: partial
aggregation runs map-side, so a hot category or user never ships its rows
whole to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAND_EDGES = (60, 300)
TOP_N = 10
#: Relative rank error of the approximate quantile sketch is 1/accuracy.
QUANTILE_ACCURACY = 10000


def duration_col(start_col: str = "session_start_ts", end_col: str = "session_end_ts") -> Column:
    """Session length in seconds: last minus first event second."""
    return (F.col(end_col) - F.col(start_col)).cast("long")


def session_durations(sessions: DataFrame) -> DataFrame:
    """Add ``session_duration_sec``; 0 for a one-event session."""
    return sessions.withColumn("session_duration_sec", duration_col())


def band_col(d: str | Column, edges: Sequence[int] = BAND_EDGES) -> Column:
    """Band code of a duration: 0 below ``edges[0]``, 1 up to ``edges[1]``, ...

    The last band also takes the upper edge itself and null durations.
    """
    d = F.col(d) if isinstance(d, str) else d
    expr = None
    for i, edge in enumerate(edges):
        expr = F.when(d < edge, F.lit(i)) if expr is None else expr.when(d < edge, F.lit(i))
    return expr.otherwise(F.lit(len(edges))).cast("int")


def duration_bands(sessions: DataFrame, edges: Sequence[int] = BAND_EDGES) -> DataFrame:
    """Add ``session_duration_sec`` and its ``band``."""
    out = session_durations(sessions)
    return out.withColumn("band", band_col("session_duration_sec", edges))


def exact_lower_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count_col: str | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Exact lower quantiles per group: the smallest value ``v`` such that at
    least ``q * n`` of the group's ``n`` values are ``<= v``.

    Values are first counted per ``(group, value)`` (a partial aggregate), so
    the ordered window per group holds one row per distinct value, not one
    per input row. ``count_col`` names the optional group size output;
    ``weight_col`` takes rows that are already counts of their value.
    """
    g = list(group_cols)
    weight = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    hist = df.groupBy(*g, value_col).agg(weight.alias("_sf_c"))
    w = Window.partitionBy(*g).orderBy(value_col)
    hist = hist.withColumn(
        "_sf_cum", F.sum("_sf_c").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_sf_n", F.sum("_sf_c").over(Window.partitionBy(*g)))
    aggs = [
        F.min(F.when(F.col("_sf_cum") >= F.ceil(F.col("_sf_n") * F.lit(q)), F.col(value_col))).alias(name)
        for name, q in quantiles.items()
    ]
    if count_col:
        aggs.append(F.max("_sf_n").alias(count_col))
    return hist.groupBy(*g).agg(*aggs)


def median_session_duration(
    sessions: DataFrame,
    group_cols: Sequence[str] = ("category",),
    exact: bool = False,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Lower median session length per category, ``duration_median``.

    By default a mergeable quantile sketch (``percentile_approx``), whose
    answer is an observed length within ``n / accuracy`` ranks of the lower
    median; ``exact=True`` gives the exact lower median.
    """
    g = list(group_cols)
    if exact:
        d = sessions.select(*g, duration_col().alias("_sf_d"))
        out = exact_lower_quantiles(d, g, "_sf_d", {"duration_median": 0.5})
        return out.select(*g, F.col("duration_median").cast("long"))
    return sessions.groupBy(*g).agg(
        F.percentile_approx(duration_col(), 0.5, accuracy).cast("long").alias("duration_median")
    )


def duration_quantiles(
    sessions: DataFrame,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = ("category",),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate duration quantiles per group plus the exact ``sessions`` count."""
    g = list(group_cols)
    names = list(quantiles)
    qs = sessions.groupBy(*g).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx(duration_col(), [quantiles[n] for n in names], accuracy).alias("_sf_q"),
    )
    return qs.select(
        *g, "sessions", *[F.col("_sf_q")[i].cast("long").alias(n) for i, n in enumerate(names)]
    )


HISTOGRAM_COLUMNS = ("session_less_1min_cnt", "session_less_5min_cnt", "session_more_5min_cnt")


def duration_histogram(
    sessions: DataFrame,
    edges: Sequence[int] = BAND_EDGES,
    names: Sequence[str] = HISTOGRAM_COLUMNS,
    group_col: str = "category",
    user_col: str = "user_id",
) -> DataFrame:
    """Per category, distinct users with at least one session in each band.

    A user counts once per band and can count in several bands; an empty
    band is 0. First one row per (category, user) says which bands the user
    hit, then those flags are summed per category: two plain aggregates and
    no distinct-count expansion.
    """
    if len(names) != len(edges) + 1:
        raise ValueError("need one name per band")
    band = band_col(duration_col(), edges)
    per_user = sessions.groupBy(group_col, user_col).agg(
        *[F.max(F.when(band == i, 1).otherwise(0)).alias(f"_sf_b{i}") for i in range(len(names))]
    )
    # A null user is kept as a group so that its category still gets a row,
    # but it is not counted.
    known = F.col(user_col).isNotNull()
    return per_user.groupBy(group_col).agg(
        *[
            F.coalesce(F.sum(F.when(known, F.col(f"_sf_b{i}"))), F.lit(0)).cast("long").alias(n)
            for i, n in enumerate(names)
        ]
    )


def approx_duration_histogram(
    sessions: DataFrame,
    edges: Sequence[int] = BAND_EDGES,
    names: Sequence[str] = HISTOGRAM_COLUMNS,
    group_col: str = "category",
    user_col: str = "user_id",
    rsd: float = 0.01,
) -> DataFrame:
    """Like :func:`duration_histogram` with HyperLogLog++ distinct counts.

    One aggregate with fixed-size sketches per category; a band with no
    users gives exactly 0.
    """
    band = band_col(duration_col(), edges)
    return sessions.groupBy(group_col).agg(
        *[
            F.approx_count_distinct(F.when(band == i, F.col(user_col)), rsd).cast("long").alias(n)
            for i, n in enumerate(names)
        ]
    )


def time_on_product(
    product_sessions: DataFrame, group_cols: Sequence[str] = ("category", "product")
) -> DataFrame:
    """Total session seconds and session count per category and product."""
    return product_sessions.groupBy(*group_cols).agg(
        F.sum(duration_col()).cast("long").alias("total_session_duration_sec"),
        F.count(F.lit(1)).alias("session_count"),
    )


def rank_products(totals: DataFrame, dense: bool = False) -> DataFrame:
    """Rank products in their category by total time, largest first.

    ``product_rank`` is 1 + the number of products with a larger total, so
    ties share a rank and leave gaps; ``dense=True`` adds ``dense_rank``.
    """
    w = Window.partitionBy("category").orderBy(F.desc("total_session_duration_sec"))
    out = totals.withColumn("product_rank", F.rank().over(w).cast("int"))
    if dense:
        out = out.withColumn("dense_rank", F.dense_rank().over(w).cast("int"))
    return out


def top_products(product_sessions: DataFrame, n: int = TOP_N) -> DataFrame:
    """Products of rank at most ``n`` per category by total session time.

    Ties can give more than ``n`` rows; products with 0 s rank too. Spark
    plans the rank filter as a group limit that keeps only the top rows of
    each category before the category shuffle.
    """
    totals = time_on_product(product_sessions).drop("session_count")
    ranked = rank_products(totals)
    return ranked.where(F.col("product_rank") <= n).select(
        "category", "product", "total_session_duration_sec", "product_rank"
    )


def approx_top_products(
    events: DataFrame,
    n: int = TOP_N,
    gap_seconds: int = 300,
    split_seconds: int = 3600,
    keys: Sequence[str] = ("user_id", "category", "product"),
) -> DataFrame:
    """Top ``n`` products per category by time in product sessions, without building sessions.

    A product session's length is the sum of its idle gaps of at most
    ``gap_seconds`` between consecutive event seconds. The gaps are summed
    inside each ``(keys, time bucket)``, in windows of ``split_seconds``
    distinct seconds at most, and then between each bucket's last second and
    the next bucket's first.
    """
    from sessionflow.operators import sessions as S

    k = list(keys)
    ev = S.valid_events(events, k)
    sec = ev.groupBy(*k, F.floor(F.col("event_ts") / split_seconds).alias("_sf_b"), "event_ts").agg(
        F.count(F.lit(1)).alias("_sf_n")
    )
    w = Window.partitionBy(*k, "_sf_b").orderBy("event_ts")
    gap = F.col("event_ts") - F.lag("event_ts").over(w)
    sec = sec.withColumn("_sf_g", F.when(gap <= gap_seconds, gap).otherwise(F.lit(0)))
    buckets = sec.groupBy(*k, "_sf_b").agg(
        F.sum("_sf_g").alias("_sf_g"), F.min("event_ts").alias("_sf_first"), F.max("event_ts").alias("_sf_last")
    )
    across = F.col("_sf_first") - F.lag("_sf_last").over(Window.partitionBy(*k).orderBy("_sf_b"))
    buckets = buckets.withColumn("_sf_g", F.col("_sf_g") + F.when(across <= gap_seconds, across).otherwise(F.lit(0)))
    totals = buckets.groupBy("category", "product").agg(
        F.sum("_sf_g").cast("long").alias("total_session_duration_sec")
    )
    ranked = rank_products(totals)
    return ranked.where(F.col("product_rank") <= n).select(
        "category", "product", "total_session_duration_sec", "product_rank"
    )
