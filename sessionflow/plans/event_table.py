"""An event table by day, loaded from log files as they land.

Every load takes the files that no earlier load has taken. It writes the names
of these files, their usable events by day, and the lines it had to set aside,
each to a folder of its own, and then publishes the load in one step. A load
that stops midway is not published, so the next one takes the same files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions import epoch_date, parse_event_time
from sessionflow.operators.quality import invalid_reason
from sessionflow.plans import sql as Q
from sessionflow.sources import fresh_path, load_table
from sessionflow.sources.event_log import EVENT_COLUMNS, event_fields
from sessionflow.sources.published import newest, publish

#: What each load writes, with its columns.
PARTS = {
    "files": "log_file string",
    "events": "log_file string, line_no long, " + ", ".join(f"{c} string" for c in EVENT_COLUMNS) + ", event_date date",
    "set_aside": "log_file string, line_no long, line string, reason string",
}


def read_part(spark: SparkSession, table_dir: str, part: str = "events") -> DataFrame:
    """The events of all published loads, or their ``files`` or ``set_aside`` lines."""
    loads = newest(spark, table_dir, {"loads": []})[1]["loads"]
    if not loads:
        return spark.createDataFrame([], PARTS[part])
    reader = spark.read.schema(f"{PARTS[part]}, load string").option("basePath", f"{table_dir}/{part}")
    return reader.parquet(*[f"{table_dir}/{part}/load={load}" for load in loads]).select(
        *[c.split()[0] for c in PARTS[part].split(", ")]
    )


def load_lines(spark: SparkSession, table_dir: str, lines: DataFrame) -> None:
    """Load the ``lines`` (log_file, line_no, line) of files that are not in the table yet.

    Lines without a user, a category or a readable time are set aside with the
    first reason that holds, as are empty lines.
    """
    number, current = newest(spark, table_dir, {"loads": []})
    load = uuid.uuid4().hex
    new = lines.select("log_file").distinct().join(read_part(spark, table_dir, "files"), "log_file", "left_anti")
    new.write.parquet(f"{table_dir}/files/load={load}")
    files = spark.read.schema(PARTS["files"]).parquet(f"{table_dir}/files/load={load}")
    if files.isEmpty():
        return
    empty = F.coalesce(F.length("line"), F.lit(0)) == 0
    rows = lines.join(files, "log_file", "left_semi").select("log_file", "line_no", "line", *event_fields("line"))
    rows = rows.withColumn("reason", F.when(empty, "empty_line").otherwise(invalid_reason()))
    events = rows.where("reason is null").drop("line", "reason").withColumn("event_date", epoch_date(parse_event_time("event_time")))
    events.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{table_dir}/events/load={load}")
    rows.where("reason is not null").select("log_file", "line_no", "line", "reason").write.parquet(f"{table_dir}/set_aside/load={load}")
    publish(spark, table_dir, number, {"loads": [*current["loads"], load]})


def load_event_log(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the landed log into an event table by day, and return the table."""
    table_dir = table_dir or fresh_path(spark, "event_table")
    load_lines(spark, table_dir, load_table(spark, data_dir, "event_lines"))
    return read_part(spark, table_dir)


_FIELDS = ", ".join(f"nullif(f[{i}], '') AS {c}" for i, c in enumerate(EVENT_COLUMNS, 1))

LOAD_EVENT_LOG_SQL = f"""
SELECT log_file, line_no, {', '.join(EVENT_COLUMNS)}, CAST(make_timestamp(event_ts * 1000000) AS DATE) AS event_date
FROM {Q.valid_sql(f"(SELECT log_file, line_no, {_FIELDS} FROM (SELECT *, string_split(line, chr(9)) AS f FROM event_lines))", ("user_id", "category"))}
"""
