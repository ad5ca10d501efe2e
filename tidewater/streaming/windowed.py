"""Watermarked streaming jobs: keep-latest per key and window, and window counts.

Both read the change subscription's landed files as a stream, put a watermark
of ``delay_minutes`` on publish time and aggregate per epoch-aligned window in
append mode: each window is emitted once, after the watermark passes its end,
and rows older than the watermark are dropped (Spark reports them as
``numRowsDroppedByWatermark``). State lives in the checkpoint, so a restarted
query resumes where it stopped. Spark's watermark only moves when data arrives,
so the newest windows are emitted once later data closes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions import time as TM
from tidewater.operators import decode as D
from tidewater.sources import read_messages

ORDER = ("publish_time", "message_id", "pos")


def latest_per_key_updates(stream: DataFrame, minutes: float = 10, delay_minutes: int = 10) -> DataFrame:
    """Streaming keep-latest: per (window, Id) the record with the greatest (publish_time, message_id, pos)."""
    seconds = TM.window_seconds(minutes)
    watermarked = stream.withWatermark("publish_time", f"{delay_minutes} minutes")
    recs = D.change_records(watermarked, keep=["message_id", "publish_time"]).select(
        "message_id", F.col("pos").cast("int").alias("pos"), "publish_time", J.string_field("record", "Id").alias("Id")
    )
    agg = recs.groupBy(TM.tumbling("publish_time", seconds).alias("w"), "Id").agg(
        F.max_by(F.struct("message_id", "pos", "publish_time"), F.struct(*ORDER)).alias("winner")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), "Id", "winner.message_id", "winner.pos", "winner.publish_time"
    )


def window_count_updates(stream: DataFrame, minutes: float = 10, delay_minutes: int = 10) -> DataFrame:
    """Streaming records and distinct messages per window (redeliveries counted once).

    Two chained stateful steps: records deduplicated within the watermark, then
    counts per (window, message) rolled up per window.
    """
    seconds = TM.window_seconds(minutes)
    watermarked = stream.withWatermark("publish_time", f"{delay_minutes} minutes")
    recs = D.change_records(watermarked, keep=["message_id", "publish_time"]).select("message_id", "pos", "publish_time")
    recs = recs.dropDuplicatesWithinWatermark(["message_id", "pos"])
    per_message = recs.groupBy(TM.tumbling("publish_time", seconds).alias("w"), "message_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_window = per_message.groupBy("w").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("messages"))
    return per_window.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records", "messages")


def start(
    updates: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Write an append-mode windowed stream to Parquet files; returns the StreamingQuery."""
    writer = updates.writeStream.outputMode("append").format("parquet").option("path", out_path).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def latest_per_key_stream_job(spark: SparkSession, tables_dir: str, out_path: str, checkpoint: str, minutes: float = 10, delay_minutes: int = 10):
    stream = read_messages(spark, tables_dir, "change_messages", streaming=True, with_attributes=False, verify=False)
    return start(latest_per_key_updates(stream, minutes, delay_minutes), out_path, checkpoint)


def window_counts_stream_job(spark: SparkSession, tables_dir: str, out_path: str, checkpoint: str, minutes: float = 10, delay_minutes: int = 10):
    stream = read_messages(spark, tables_dir, "change_messages", streaming=True, with_attributes=False, verify=False)
    return start(window_count_updates(stream, minutes, delay_minutes), out_path, checkpoint)
