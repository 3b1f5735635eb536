"""Export of sessionized events as a table partitioned by event day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.functions import epoch_date, parse_event_time
from sessionflow.operators import sessions as S
from sessionflow.plans import sql as Q
from sessionflow.sources import fresh_path, load_table

UC = ("user_id", "category")


def write_sessionized_by_day(tagged: DataFrame, path: str) -> None:
    """Write tagged events as Parquet partitioned by ``event_date``.

    Dynamic partition overwrite replaces only the days present in ``tagged``
    and leaves other days of an existing table alone. Rows are gathered by
    day, and Spark splits a large day into several files by size.
    """
    (
        tagged.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def export_sessionized_events_by_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Tag every valid shop event with its session and export it by day."""
    tagged = S.sessionize_events(load_table(spark, data_dir, "shop_events"), UC)
    tagged = tagged.withColumn("event_date", epoch_date(parse_event_time("event_time")))
    out = out or fresh_path(spark, "sessionized_by_day")
    write_sessionized_by_day(tagged, out)
    back = spark.read.parquet(out)
    return back.select(*tagged.columns)


EXPORT_SESSIONIZED_EVENTS_BY_DAY_SQL = f"""
SELECT category, product, user_id, event_time, event_type, received_at,
       '#' || user_id || '#' || category || '#' || CAST(s_start AS VARCHAR) AS session_id,
       {Q.fmt_sql('s_start')} AS session_start_ts, {Q.fmt_sql('s_end')} AS session_end_ts,
       CAST(make_timestamp(event_ts * 1000000) AS DATE) AS event_date
FROM {Q.tagged_sql('shop_events', UC)}
"""
