"""Current state of each chat: upserts from the change stream, and per-chat summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators import decode as D
from tidewater.operators import windows as W
from tidewater.plans.archive import loaded_records
from tidewater.plans.changes import change_messages
from tidewater.plans.events import AGENT_STATUS, record_messages


def latest_change_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chat Id (JSON string), its newest change record: message_id, pos, publish_time, Status."""
    recs = D.change_records(change_messages(spark, tables_dir)).select(
        "message_id",
        F.col("pos").cast("int").alias("pos"),
        "publish_time",
        J.string_field("record", "Id").alias("Id"),
        J.string_field("record", "Status").alias("Status"),
    ).where(F.col("Id").isNotNull())
    return W.latest_per_key(recs, ["Id"], ["message_id", "pos", "publish_time", "Status"])


def current_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state per chat: the newest change when not older than the loaded row, else the loaded row.

    Both sides are reduced to one row per Id by partial aggregates before they
    meet, so the join has no hot key.
    """
    seed = W.latest_per_key(
        loaded_records(spark, tables_dir).select("Id", "publish_time", "load_id", "Status"),
        ["Id"],
        ["publish_time", "Status"],
        order=("publish_time", "load_id"),
    ).select("Id", F.col("publish_time").alias("t_time"), F.col("Status").alias("t_status"))
    change = latest_change_per_id(spark, tables_dir).select(
        "Id",
        F.col("publish_time").alias("c_time"),
        F.col("message_id").alias("c_message_id"),
        F.col("pos").alias("c_pos"),
        F.col("Status").alias("c_status"),
    )
    both = seed.join(change, on="Id", how="full")
    use_change = F.col("c_time").isNotNull() & (F.col("t_time").isNull() | (F.col("c_time") >= F.col("t_time")))
    return both.select(
        "Id",
        F.when(use_change, F.col("c_time")).otherwise(F.col("t_time")).alias("publish_time"),
        F.when(use_change, F.lit("change")).otherwise(F.lit("table")).alias("source"),
        F.when(use_change, F.col("c_message_id")).alias("message_id"),
        F.when(use_change, F.col("c_pos")).alias("pos"),
        F.when(use_change, F.col("c_status")).otherwise(F.col("t_status")).alias("Status"),
    )


def chat_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chat with events: event counts, first and last event, ratings, and current status."""
    msgs = record_messages(spark, tables_dir)
    events = D.single_records(msgs, keep=["message_id", "publish_time", "attributes"]).select(
        "message_id",
        "publish_time",
        F.col("attributes").getItem("object_type").alias("object_type"),
        J.string_field("record", "Id").alias("Id"),
        J.string_field("record", "event_type").alias("event_type"),
        D.DELIVERY,
    )
    events = D.distinct_on(events, ["message_id"])
    events = events.where(F.col("Id").isNotNull() & ~F.coalesce(F.col("object_type") == AGENT_STATUS, F.lit(False)))
    per_id = events.groupBy("Id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("publish_time").alias("first_event"),
        F.max("publish_time").alias("last_event"),
        F.count_if(F.col("event_type") == "rating").alias("ratings"),
    )
    status = latest_change_per_id(spark, tables_dir).select("Id", F.col("Status").alias("status"))
    return per_id.join(status, on="Id", how="left").select("Id", "events", "first_event", "last_event", "ratings", "status")
