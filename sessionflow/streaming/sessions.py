"""Sessions over a stream of events with Structured Streaming.

Rows arrive in arrival order. A valid row is *late* when it was stored more
than ``late_after_seconds`` after it happened; late rows go to a side output
and take no part in sessions. So do rows dated after their arrival, which
would push the watermark past the rows that follow them. The event-time watermark trails the newest
event by ``late_after_seconds``: every on-time row is at most that old when
it arrives, so the watermark never drops one, and a session is emitted once,
when the watermark has passed its end plus the gap. Sessions are Spark's
``session_window`` with the gap as its duration; a gap of exactly the gap
duration stays in the session, as in the batch operators.

Exactly-once output comes from the checkpointed file sinks (and, for tagged
events and the category report, from tables keyed by batch id that
``foreachBatch`` writes): a restart from the checkpoint neither loses nor repeats
rows. The bounds of open sessions live in the state store, so memory grows with the
sessions open within the watermark delay, not with the stream's length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.functions import format_session_time, parse_event_time, session_id
from sessionflow.operators import reports as R
from sessionflow.operators import sessions as S
from sessionflow.sources import session_settings, shared_dir, small_tasks

UC = ("user_id", "category")
GAP_SECONDS = 300

#: Epoch seconds of a finished session's first and last event, beside the events tagged with it.
SESSION_START, SESSION_END = "_sf_ss", "_sf_se"
LATE_AFTER_SECONDS = 3600
SHOP_SCHEMA = (
    "category string, product string, user_id string, event_time string, event_type string, received_at timestamp"
)


#: Keeps state in RocksDB, of which a machine holds a bounded part in memory and saves only the changes.
_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


#: A micro-batch is read in small pieces, as a task holds all sessions of its piece in
#: memory. It joins them before the shuffle, so fewer rows are sent.
_SMALL_PIECES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state on local disks.

    One that goes on from a checkpoint keeps the kind of state it began with.
    """
    return session_settings(spark, _ON_DISK)


def read_event_stream(
    spark: SparkSession, path: str, schema: str = SHOP_SCHEMA, files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet folder as a stream; new files are taken oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def split_late(
    stream: DataFrame,
    keys: Sequence[str] = UC,
    late_after_seconds: int = LATE_AFTER_SECONDS,
    time_col: str = "event_time",
) -> tuple[DataFrame, DataFrame]:
    """(on-time valid rows, valid rows set aside), both with ``event_ts``.

    Set aside are late rows and rows dated after their arrival. The watermark
    is declared before invalid rows are dropped, so any row with a readable
    time (a heartbeat with null keys, say) moves it.
    """
    ev = stream.withColumn("_sf_time", F.timestamp_seconds(parse_event_time(time_col)))
    t = F.unix_seconds("_sf_time")
    delay = F.floor(F.unix_micros("received_at") / 1_000_000) - t
    aside = F.coalesce((delay > late_after_seconds) | (delay < 0), F.lit(False))
    keys_ok = F.lit(True)
    for k in keys:
        keys_ok = keys_ok & F.col(k).isNotNull()
    # The check is written on the event-time column itself: Catalyst does not
    # move such predicates below the watermark, so rows dropped here
    # (heartbeats with null keys) still advance it.
    valid = F.when(keys_ok, F.col("_sf_time")).isNotNull()
    # One second more than the limit: a row of exactly that age can still join
    # the session that ended a full gap before it.
    ontime = ev.where(~aside).withWatermark("_sf_time", f"{late_after_seconds + 1} seconds").where(valid)
    return ontime.withColumn("event_ts", t), ev.where(aside & valid).withColumn("event_ts", t)


def session_stream(
    ontime: DataFrame, keys: Sequence[str] = UC, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """One row per finished session: id, keys, start, end and event count."""
    k = list(keys)
    agg = ontime.groupBy(*k, F.session_window("_sf_time", f"{gap_seconds} seconds")).agg(
        F.min("event_ts").alias("session_start_ts"),
        F.max("event_ts").alias("session_end_ts"),
        F.count(F.lit(1)).alias("event_count"),
    )
    return agg.select(
        session_id(k, "session_start_ts").alias("session_id"),
        *k,
        "session_start_ts",
        "session_end_ts",
        "event_count",
    )


def file_sink(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a stream's available rows to a Parquet folder, each exactly once."""
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("compression", "zstd")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def run_session_stream(
    stream: DataFrame,
    out_dir: str,
    keys: Sequence[str] = UC,
    gap_seconds: int = GAP_SECONDS,
    columns: Sequence[str] | None = None,
) -> None:
    """Sessionize ``stream`` into ``out_dir/sessions``; late rows to ``out_dir/late``.

    Processes what is available and returns; call again (same ``out_dir``)
    to continue from the checkpoints in ``out_dir/_checkpoints``.
    ``columns`` picks the input columns the late output keeps.
    """
    cols = list(columns or stream.columns)
    ontime, late = split_late(stream, keys)
    q1 = file_sink(late.select(*cols), f"{out_dir}/late", f"{out_dir}/_checkpoints/late")
    with session_settings(stream.sparkSession, _SMALL_PIECES):
        q2 = file_sink(session_stream(ontime, keys, gap_seconds), f"{out_dir}/sessions", f"{out_dir}/_checkpoints/sessions")
    q1.awaitTermination()
    q2.awaitTermination()


def run_sessionized_event_stream(
    stream: DataFrame,
    out_dir: str,
    keys: Sequence[str] = UC,
    gap_seconds: int = GAP_SECONDS,
    columns: Sequence[str] | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    name: str = "events",
) -> None:
    """Tag on-time rows into ``out_dir/events``; the others go to ``out_dir/late``.

    ``finish`` may turn the tagged events of finished sessions into something
    else to write, under ``name``; it also gets ``event_ts``, ``SESSION_START``
    and ``SESSION_END``.

    The stream is first copied to ``out_dir/staged``, and sessions are built
    over that copy. Only their bounds are kept as state: each batch of
    finished sessions is joined with the staged rows of its time span and
    written under its batch id, so a replayed batch replaces its own folder.
    """
    cols = list(columns or stream.columns)
    spark = stream.sparkSession
    staged = f"{out_dir}/staged"
    file_sink(stream.select(*cols), staged, f"{out_dir}/_checkpoints/staged").awaitTermination()
    copy = spark.readStream.schema(stream.select(*cols).schema).parquet(staged)
    ontime, late = split_late(copy, keys)
    q1 = file_sink(late.select(*cols), f"{out_dir}/late", f"{out_dir}/_checkpoints/late")

    def write_events(batch: DataFrame, batch_id: int) -> None:
        found = batch.select(
            *keys,
            F.col("session_start_ts").alias(SESSION_START),
            F.col("session_end_ts").alias(SESSION_END),
        ).persist()
        span = found.agg(format_session_time(F.min(SESSION_START)), format_session_time(F.max(SESSION_END))).first()
        if span[0] is not None:
            rows, _ = split_late(spark.read.schema(copy.schema).parquet(staged), keys)
            # Valid times sort as text, so the scan skips files outside the span.
            near = rows.where(F.col("event_time").between(*span))
            tagged = S.assign_sessions(near, found, keys, "event_ts", SESSION_START, SESSION_END)
            # Ids and texts are made after the join, so that they aren't shuffled.
            done = finish(tagged) if finish else tagged.select(
                *cols,
                session_id(keys, SESSION_START).alias("session_id"),
                format_session_time(SESSION_START).alias("session_start_ts"),
                format_session_time(SESSION_END).alias("session_end_ts"),
            )
            done.write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir}/{name}/batch={batch_id}")
        found.unpersist()

    writer = (
        session_stream(ontime, keys, gap_seconds)
        .writeStream.foreachBatch(write_events)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/events")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with session_settings(spark, _SMALL_PIECES):
        q2 = writer.start()
    q1.awaitTermination()
    q2.awaitTermination()


def run_category_report_stream(
    stream: DataFrame, out_dir: str, keys: Sequence[str] = UC, gap_seconds: int = GAP_SECONDS
) -> None:
    """Keep per-category partial counts of finished sessions under ``out_dir``.

    Each micro-batch of sessions adds a duration histogram per category and
    the category's users, written under its batch id; a replayed batch
    overwrites its own folder, so the partials are exactly once.
    """
    ontime, _ = split_late(stream, keys)
    sessions = session_stream(ontime, keys, gap_seconds)

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        d = R.duration_col()
        batch.persist()
        batch.groupBy("category", d.alias("d")).agg(F.count(F.lit(1)).alias("n")).write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/durations/batch={batch_id}")
        batch.select("category", "user_id").distinct().write.mode("overwrite").parquet(
            f"{out_dir}/users/batch={batch_id}"
        )
        batch.unpersist()

    writer = (
        sessions.writeStream.foreachBatch(write_partials)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/report")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with session_settings(stream.sparkSession, _SMALL_PIECES):
        q = writer.start()
    q.awaitTermination()


def category_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per category: sessions, distinct users, session time and lower median."""
    durations = spark.read.parquet(f"{out_dir}/durations")
    users = spark.read.parquet(f"{out_dir}/users")
    totals = durations.groupBy("category").agg(
        F.sum("n").cast("long").alias("sessions"),
        F.sum(F.col("d") * F.col("n")).cast("long").alias("total_duration_sec"),
    )
    med = R.exact_lower_quantiles(durations, ["category"], "d", {"median_duration_sec": 0.5}, weight_col="n")
    shared_dir(spark)
    with small_tasks(spark):
        distinct = users.groupBy("category").agg(F.count_distinct("user_id").alias("distinct_users")).checkpoint()
    return (
        totals.join(distinct, "category")
        .join(med, "category")
        .select(
            "category",
            "sessions",
            "distinct_users",
            "total_duration_sec",
            F.col("median_duration_sec").cast("long"),
        )
    )
