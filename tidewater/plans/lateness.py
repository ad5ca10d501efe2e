"""Watermark lateness of the change stream, replayed exactly over stored rows.

Structured Streaming drops rows older than its watermark. These queries replay
that rule over the landed rows in arrival order, so a team can see what a
streaming run dropped, choose a watermark delay, and correct the streamed
keep-latest result with the rows it lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions import time as TM
from tidewater.operators import decode as D
from tidewater.operators import lateness as L
from tidewater.operators import windows as W
from tidewater.plans.changes import change_messages
from tidewater.plans.changes import latest_per_key as batch_latest_per_key
from tidewater.sources import read_messages

TEN_MINUTES = 600
# Delays compared by watermark_delay_sweep, in minutes.
SWEEP_DELAYS = (0, 1, 10, 60, 1440)


def _rows_with_watermark(spark: SparkSession, tables_dir: str, with_data: bool = False) -> DataFrame:
    rows = read_messages(spark, tables_dir, "change_messages", with_attributes=False, verify=False)
    cols = ["message_id", "publish_time", "received_at"] + (["data"] if with_data else [])
    return L.with_watermark(rows.select(*cols))


def stream_late_data(spark: SparkSession, tables_dir: str, delay_minutes: int = 10) -> DataFrame:
    """Deliveries a stream with a ``delay_minutes`` watermark drops as late, with that watermark.

    The number of stored rows dropped is reported as the observed metric ``late_data.rows_dropped``.
    """
    late = L.late_rows(_rows_with_watermark(spark, tables_dir), delay_minutes * 60).where("late")
    late = late.observe("late_data", F.count(F.lit(1)).alias("rows_dropped"))
    # A row stored twice is one delivery.
    return late.select("message_id", "received_at", "publish_time", "watermark").dropDuplicates(["message_id", "received_at", "publish_time"])


def watermark_delay_sweep(spark: SparkSession, tables_dir: str, delays: tuple[int, ...] = SWEEP_DELAYS) -> DataFrame:
    """Rows and whole messages dropped as late for several watermark delays.

    The running maximum is computed once; each delay only changes a comparison.
    """
    rows = _rows_with_watermark(spark, tables_dir)
    swept = rows.select(
        "message_id",
        "publish_time",
        "max_event_before",
        F.explode(F.array(*[F.lit(d) for d in delays])).alias("delay_minutes"),
    )
    wm = F.col("max_event_before") - F.make_dt_interval(mins=F.col("delay_minutes"))
    swept = swept.withColumn("late", F.coalesce(F.col("publish_time") < wm, F.lit(False)))
    per_message = swept.groupBy("delay_minutes", "message_id").agg(
        F.count_if("late").alias("late_rows"), F.bool_and("late").alias("all_late")
    )
    return per_message.groupBy(F.col("delay_minutes").cast("int").alias("delay_minutes")).agg(
        F.sum("late_rows").alias("late_rows"), F.count_if("all_late").alias("late_messages")
    )


def on_time_rows(spark: SparkSession, tables_dir: str, delay_minutes: int = 10) -> DataFrame:
    """The rows a stream with that watermark keeps, payload included, each message as first kept."""
    rows = L.late_rows(_rows_with_watermark(spark, tables_dir, with_data=True), delay_minutes * 60)
    return D.first_deliveries(rows.where(~F.col("late")).select("message_id", "publish_time", "received_at", "data"))


def latest_per_key_stream(spark: SparkSession, tables_dir: str, minutes: float = 10, delay_minutes: int = 10) -> DataFrame:
    """Final result of the streaming keep-latest job: late rows dropped, every window closed.

    The streaming job itself is :func:`tidewater.streaming.windowed.latest_per_key_stream_job`;
    this replays its result over stored rows.
    """
    seconds = TM.window_seconds(minutes)
    recs = D.change_records(on_time_rows(spark, tables_dir, delay_minutes))
    recs = W.assign_windows(recs.select("message_id", "pos", "publish_time", J.string_field("record", "Id").alias("Id")), seconds)
    out = W.latest_per_key(recs, ["window_start", "Id"], ["message_id", "pos", "publish_time"])
    return out.select("window_start", "Id", "message_id", F.col("pos").cast("int").alias("pos"), "publish_time")


def window_counts_stream(spark: SparkSession, tables_dir: str, minutes: float = 10, delay_minutes: int = 10) -> DataFrame:
    """Final result of the streaming window counts: records and distinct messages per window."""
    seconds = TM.window_seconds(minutes)
    recs = D.change_records(on_time_rows(spark, tables_dir, delay_minutes))
    recs = D.distinct_on(recs.select("message_id", "pos", "publish_time"), ["message_id", "pos"])
    return W.assign_windows(recs, seconds).groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("message_id").alias("messages")
    )


def late_window_corrections(spark: SparkSession, tables_dir: str, minutes: float = 10, delay_minutes: int = 10) -> DataFrame:
    """Window and Id groups whose streamed winner is missing or differs from the batch winner."""
    batch = batch_latest_per_key(spark, tables_dir, minutes).select(
        "window_start", "Id", F.col("message_id").alias("batch_message_id"), F.col("pos").alias("batch_pos")
    )
    stream = latest_per_key_stream(spark, tables_dir, minutes, delay_minutes).select(
        F.col("window_start").alias("s_window_start"),
        F.col("Id").alias("s_Id"),
        F.col("message_id").alias("stream_message_id"),
        F.col("pos").alias("stream_pos"),
    )
    joined = batch.join(
        stream,
        (batch["window_start"] == stream["s_window_start"]) & batch["Id"].eqNullSafe(stream["s_Id"]),
        "left",
    )
    differs = F.col("stream_message_id").isNull() | (F.col("stream_message_id") != F.col("batch_message_id")) | (
        F.col("stream_pos") != F.col("batch_pos")
    )
    return joined.where(differs).select(
        "window_start", "Id", "stream_message_id", "stream_pos", "batch_message_id", "batch_pos"
    )


def record_accounting(spark: SparkSession, tables_dir: str, minutes: float = 10, delay_minutes: int = 10) -> DataFrame:
    """Per day: messages, invalid, bad elements, records, late, surviving and superseded records.

    records = surviving + superseded + late holds by construction and is checked
    by the tests.
    """
    seconds = TM.window_seconds(minutes)
    rows = L.late_rows(_rows_with_watermark(spark, tables_dir), delay_minutes * 60)
    msg_late = rows.groupBy("message_id").agg(F.bool_and("late").alias("msg_late"))

    msgs = change_messages(spark, tables_dir)
    decoded = D.decode_messages(msgs)
    elements = F.when(F.col("kind") == "array", J.as_array("value"))
    per_message = D.distinct_on(
        decoded.select(
            "message_id",
            TM.day("publish_time").alias("dt"),
            (F.col("kind").isNull() | (F.col("kind") != "array")).alias("invalid"),
            F.coalesce(F.size(F.filter(elements, lambda e: J.kind(e) != "object")), F.lit(0)).alias("bad_elements"),
        ),
        ["message_id"],
    )
    recs = D.distinct_on(
        D.change_records(msgs).select("message_id", "pos", "publish_time", J.string_field("record", "Id").alias("Id")),
        ["message_id", "pos"],
    ).join(msg_late, on="message_id", how="inner")
    kept = W.assign_windows(recs.where(~F.col("msg_late")), seconds)
    winners = W.latest_per_key(kept, ["window_start", "Id"], ["publish_time"]).groupBy(
        TM.day("publish_time").alias("dt")
    ).agg(F.count(F.lit(1)).alias("surviving"))
    rec_counts = recs.groupBy(TM.day("publish_time").alias("dt")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("msg_late").alias("late")
    )
    msg_counts = per_message.groupBy("dt").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("invalid").alias("invalid"),
        F.sum("bad_elements").cast("long").alias("bad_elements"),
    )
    out = msg_counts.join(rec_counts, on="dt", how="left").join(winners, on="dt", how="left")
    out = out.fillna(0, subset=["records", "late", "surviving"])
    return out.select(
        "dt",
        "messages",
        "invalid",
        "bad_elements",
        "records",
        "late",
        "surviving",
        (F.col("records") - F.col("late") - F.col("surviving")).alias("superseded"),
    )


# Reference SQL (DuckDB, tables as views under their names) for stream_late_data.
STREAM_LATE_DATA_SQL = """
WITH r AS (
  SELECT message_id, received_at, publish_time,
         max(publish_time) OVER (ORDER BY received_at
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS best
  FROM change_messages
)
SELECT message_id, received_at, publish_time, best - INTERVAL 10 MINUTE AS watermark
FROM r WHERE publish_time < best - INTERVAL 10 MINUTE
"""

# Reference SQL (DuckDB) for watermark_delay_sweep.
WATERMARK_DELAY_SWEEP_SQL = """
WITH r AS (
  SELECT message_id, publish_time,
         max(publish_time) OVER (ORDER BY received_at
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS best
  FROM change_messages
), d AS (SELECT unnest([0, 1, 10, 60, 1440]) AS delay_minutes),
flags AS (
  SELECT d.delay_minutes, r.message_id,
         coalesce(r.publish_time < r.best - to_minutes(d.delay_minutes::BIGINT), false) AS late
  FROM r, d
), per_message AS (
  SELECT delay_minutes, message_id, count(*) FILTER (WHERE late) AS late_rows, bool_and(late) AS all_late
  FROM flags GROUP BY delay_minutes, message_id
)
SELECT delay_minutes::INTEGER AS delay_minutes, sum(late_rows)::BIGINT AS late_rows,
       count(*) FILTER (WHERE all_late)::BIGINT AS late_messages
FROM per_message GROUP BY delay_minutes
"""
