"""Data checks on raw deliveries: unusable rows, line shapes, repeats,
redeliveries, key spellings and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions import epoch_date, parse_event_time, read_event_time
from sessionflow.sources.event_log import EVENT_COLUMNS

#: Reasons a row cannot be sessionized, in the order they are checked.
INVALID_REASONS = ("null_user", "null_category", "null_time", "bad_time")


def invalid_reason(
    user_col: str = "user_id", category_col: str = "category", time_col: str = "event_time"
) -> F.Column:
    """The first reason a row cannot be sessionized, or null for a valid row."""
    return (
        F.when(F.col(user_col).isNull(), F.lit("null_user"))
        .when(F.col(category_col).isNull(), F.lit("null_category"))
        .when(F.col(time_col).isNull(), F.lit("null_time"))
        .when(parse_event_time(time_col).isNull(), F.lit("bad_time"))
    )


def split_invalid(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``); together they are the input."""
    tagged = events.withColumn("reason", invalid_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def line_shapes(lines: DataFrame, file_col: str = "log_file", line_col: str = "line", fields: int = 5) -> DataFrame:
    """Per log file: lines, and how many are empty, short, long or have empty fields."""
    parts = F.split(F.col(line_col), "\t", -1)
    n = F.size(parts)
    nonempty = F.length(F.col(line_col)) > 0
    has_empty = F.exists(F.slice(parts, 1, fields), lambda x: x == F.lit(""))
    return lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~nonempty).alias("empty_lines"),
        F.count_if(nonempty & (n < fields)).alias("short_lines"),
        F.count_if(n > fields).alias("long_lines"),
        F.count_if(nonempty & has_empty).alias("empty_field_lines"),
    )


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows occurring at least twice (nulls equal), with ``copies``.

    A plain group-by: partial counts are combined map-side, so even a group
    of copies holding a large share of the rows ships one row per task.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def redelivered(new: DataFrame, old: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Value tuples present in both deliveries, with their copies in each.

    Both sides are counted per tuple first; the join then matches one row
    per tuple on each side, with nulls equal.
    """
    cols = list(columns)
    a = new.groupBy(*cols).agg(F.count(F.lit(1)).alias("new_copies"))
    b = old.groupBy(*cols).agg(F.count(F.lit(1)).alias("shop_copies"))
    b = b.select(*[F.col(c).alias(f"_sf_{c}") for c in cols], "shop_copies")
    cond = [a[c].eqNullSafe(b[f"_sf_{c}"]) for c in cols]
    return a.join(b, on=cond, how="inner").select(*cols, "new_copies", "shop_copies")


def normalize_key(c: F.Column) -> F.Column:
    """Lower-cased value with white space (Unicode rules) removed at both ends."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def mend_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(each event once with mended keys and time, unusable rows as received with ``reason``).

    ``category`` and ``user_id`` are normalized, an empty one counting as
    missing, and times are read in any known form. Rows that then agree in
    category, product, user, second and type are one event: it keeps their earliest
    ``received_at`` and their number as ``copies``, so copies and unusable rows
    add up to the input.
    """
    keys = {f"_sf_{c}": F.nullif(normalize_key(F.col(c)), F.lit("")) for c in ("user_id", "category")}
    tagged = events.withColumns(keys | {"_sf_ts": read_event_time("event_time")}).withColumn(
        "reason",
        F.when(F.col("_sf_user_id").isNull(), "null_user")
        .when(F.col("_sf_category").isNull(), "null_category")
        .when(F.col("event_time").isNull(), "null_time")
        .when(F.col("_sf_ts").isNull(), "bad_time"),
    )
    mended = tagged.where("reason is null").groupBy(
        F.col("_sf_category").alias("category"), "product", F.col("_sf_user_id").alias("user_id"), F.col("_sf_ts").alias("event_ts"), "event_type"
    )
    clean = mended.agg(F.min("received_at").alias("received_at"), F.count("*").alias("copies"))
    return clean, tagged.where("reason is not null").select(*events.columns, "reason")


def key_spelling_variants(df: DataFrame, columns: Sequence[str] = ("category", "user_id")) -> DataFrame:
    """Stored spellings whose normalized form has at least two spellings."""
    parts = []
    for c in columns:
        counts = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("spelling")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        counts = counts.select(
            F.lit(c).alias("column_name"), normalize_key(F.col("spelling")).alias("normalized"), "spelling", "rows"
        )
        parts.append(counts)
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    w = Window.partitionBy("column_name", "normalized")
    return allc.withColumn("_sf_n", F.count(F.lit(1)).over(w)).where(F.col("_sf_n") >= 2).drop("_sf_n")


def late_arrivals(
    df: DataFrame, late_after_seconds: int = 3600, group_col: str = "category"
) -> DataFrame:
    """Per category and UTC arrival day: rows, rows stored more than an hour
    after they happened, and the longest delay in whole seconds."""
    t = parse_event_time("event_time")
    recv = F.floor(F.unix_micros("received_at") / 1_000_000)
    delay = recv - t
    return df.groupBy(group_col, epoch_date(recv).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > late_after_seconds).alias("late_rows"),
        F.max(delay).cast("long").alias("max_delay_sec"),
    )
