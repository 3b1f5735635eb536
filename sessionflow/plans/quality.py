"""Data-check jobs over the deliveries and the landed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.functions import epoch_date
from sessionflow.operators import quality as QC
from sessionflow.plans import sql as Q
from sessionflow.sources import fresh_path, load_table

SHOP_COLUMNS = "category, product, user_id, event_time, event_type, received_at"


def quarantine_invalid_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid and unusable shop rows apart; return the unusable ones.

    ``out_dir`` receives ``valid/`` and ``quarantine/`` Parquet folders; by
    default a fresh folder under the shared checkpoint location.
    """
    out_dir = out_dir or fresh_path(spark, "quarantine")
    valid, bad = QC.split_invalid(load_table(spark, data_dir, "shop_events"))
    valid.write.mode("overwrite").parquet(f"{out_dir}/valid")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


QUARANTINE_INVALID_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT {SHOP_COLUMNS},
    CASE WHEN user_id IS NULL THEN 'null_user' WHEN category IS NULL THEN 'null_category'
         WHEN event_time IS NULL THEN 'null_time'
         WHEN ({Q.epoch_sql('event_time')}) IS NULL THEN 'bad_time' END AS reason
  FROM shop_events) WHERE reason IS NOT NULL
"""


def line_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed log file, counts of empty, short, long and empty-field lines."""
    return QC.line_shapes(load_table(spark, data_dir, "event_lines"))


LINE_SHAPE_REPORT_SQL = """
SELECT log_file, count(*) AS lines,
  count(*) FILTER (WHERE line = '') AS empty_lines,
  count(*) FILTER (WHERE line <> '' AND len(string_split(line, chr(9))) < 5) AS short_lines,
  count(*) FILTER (WHERE len(string_split(line, chr(9))) > 5) AS long_lines,
  count(*) FILTER (WHERE line <> '' AND list_contains(string_split(line, chr(9))[1:5], '')) AS empty_field_lines
FROM event_lines GROUP BY log_file
"""


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop rows that occur more than once, with how often."""
    return QC.duplicate_rows(load_table(spark, data_dir, "shop_events"))


DUPLICATE_EVENT_ROWS_SQL = f"""
SELECT {SHOP_COLUMNS}, count(*) AS copies FROM shop_events GROUP BY ALL HAVING count(*) >= 2
"""


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later-delivery events repeating a main-delivery row's five texts."""
    return QC.redelivered(load_table(spark, data_dir, "new_events"), load_table(spark, data_dir, "shop_events"))


REDELIVERED_EVENTS_SQL = """
SELECT a.category, a.product, a.user_id, a.event_time, a.event_type, a.n AS new_copies, b.n AS shop_copies
FROM (SELECT category, product, user_id, event_time, event_type, count(*) AS n FROM new_events GROUP BY ALL) a
JOIN (SELECT category, product, user_id, event_time, event_type, count(*) AS n FROM shop_events GROUP BY ALL) b
  ON a.category IS NOT DISTINCT FROM b.category AND a.product IS NOT DISTINCT FROM b.product
 AND a.user_id IS NOT DISTINCT FROM b.user_id AND a.event_time IS NOT DISTINCT FROM b.event_time
 AND a.event_type IS NOT DISTINCT FROM b.event_type
"""


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and user values differing only in case or edge white space."""
    return QC.key_spelling_variants(load_table(spark, data_dir, "shop_events"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and arrival day, late rows and the longest delay."""
    return QC.late_arrivals(load_table(spark, data_dir, "shop_events"))


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT category, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, count(*) AS rows,
  count(*) FILTER (WHERE CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) - ({Q.epoch_sql('event_time')}) > 3600) AS late_rows,
  max(CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) - ({Q.epoch_sql('event_time')})) AS max_delay_sec
FROM shop_events GROUP BY ALL
"""


def clean_event_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One event table from both deliveries, with spellings and times mended and each event once.

    ``out_dir`` receives ``events/``, by the UTC date of the event, and
    ``set_aside/`` with the rows that can't be mended and why.
    """
    out_dir = out_dir or fresh_path(spark, "clean_events")
    clean, unusable = QC.mend_events(load_table(spark, data_dir, "shop_events").unionByName(load_table(spark, data_dir, "new_events")))
    dated = clean.withColumn("event_date", epoch_date("event_ts"))
    dated.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{out_dir}/events")
    unusable.write.parquet(f"{out_dir}/set_aside")
    return spark.read.schema(dated.schema).parquet(f"{out_dir}/events").select(*clean.columns)


# White space at the ends, by Unicode's rules.
_STRIPPED = "regexp_replace({0}, '^[\\s\\x0B\\x85\\p{{Z}}]+|[\\s\\x0B\\x85\\p{{Z}}]+$', '', 'g')"
_CLOCK = "[ T](\\d{1,2}):(\\d{1,2}):(\\d{1,2})(\\.\\d+)?Z?"

CLEAN_EVENT_TABLE_SQL = f"""
WITH stripped AS (
  SELECT *, {_STRIPPED.format("event_time")} AS t FROM (SELECT * FROM shop_events UNION ALL SELECT * FROM new_events)),
mended AS (
  SELECT nullif(lower({_STRIPPED.format("category")}), '') AS category, product, nullif(lower({_STRIPPED.format("user_id")}), '') AS user_id,
    CASE WHEN regexp_full_match(t, '\\d+') THEN TRY_CAST(t AS BIGINT)
      WHEN regexp_full_match(t, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}{_CLOCK}')
        THEN CAST(epoch(try_strptime(regexp_replace(replace(t, 'T', ' '), '(\\.\\d+)?Z?$', ''), '%Y-%m-%d %H:%M:%S')) AS BIGINT)
      WHEN regexp_full_match(t, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}{_CLOCK}')
        THEN CAST(epoch(try_strptime(regexp_replace(replace(t, 'T', ' '), '(\\.\\d+)?Z?$', ''), '%d/%m/%Y %H:%M:%S')) AS BIGINT)
    END AS event_ts, event_type, received_at
  FROM stripped)
SELECT category, product, user_id, event_ts, event_type, min(received_at) AS received_at, count(*) AS copies
FROM mended WHERE category IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY category, product, user_id, event_ts, event_type
"""
