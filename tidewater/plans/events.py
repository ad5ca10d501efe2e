"""Queries over the event subscription: one JSON object per message, routed by attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions import time as TM
from tidewater.operators import decode as D
from tidewater.sources import read_messages

# Attribute copied beside each event by promote_attributes, in output order.
PROMOTED_ATTRIBUTES = ("object_type", "publisher", "origin", "retry")
AGENT_STATUS = "agent_status"
CHAT_EVENTS = "chat_events"


def record_messages(spark: SparkSession, tables_dir: str, attributes: bool = True) -> DataFrame:
    """Landed event messages, each as first delivered."""
    return D.first_deliveries(read_messages(spark, tables_dir, "record_messages", with_attributes=attributes, verify=False))


def destination(attributes: Column | str = "attributes") -> Column:
    """Target table of an event message: agent_status when its object_type says so exactly."""
    attrs = F.col(attributes) if isinstance(attributes, str) else attributes
    return F.when(F.coalesce(attrs.getItem("object_type") == AGENT_STATUS, F.lit(False)), F.lit(AGENT_STATUS)).otherwise(
        F.lit(CHAT_EVENTS)
    )


def source_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed event messages with their attributes map, every stored row, declared schema."""
    msgs = read_messages(spark, tables_dir, "record_messages", with_attributes=True, verify=True)
    return msgs.select("message_id", "publish_time", "data", "attributes")


def decode_single_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event messages that are exactly one JSON object, with Id, event_type and key count."""
    recs = D.single_records(record_messages(spark, tables_dir, attributes=False))
    out = recs.select(
        "message_id",
        "publish_time",
        J.string_field("record", "Id").alias("Id"),
        J.string_field("record", "event_type").alias("event_type"),
        F.size(F.map_keys(J.as_object("record"))).cast("int").alias("n_keys"),
        D.DELIVERY,
    )
    return D.distinct_on(out, ["message_id"])


def promote_attributes(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = PROMOTED_ATTRIBUTES) -> DataFrame:
    """Named attributes as columns beside each event message; the payload is not read."""
    msgs = record_messages(spark, tables_dir)
    out = msgs.select(
        "message_id", *[F.col("attributes").getItem(n).alias(n) for n in names], D.delivery_rank().alias(D.DELIVERY)
    )
    return D.distinct_on(out, ["message_id"])


def route_by_object_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and destination table: distinct messages and distinct chat Ids."""
    decoded = D.decode_messages(record_messages(spark, tables_dir))
    per_message = D.distinct_on(
        decoded.select(
            "message_id",
            TM.day("publish_time").alias("dt"),
            destination().alias("destination"),
            F.when(F.col("kind") == "object", J.string_field("value", "Id")).alias("Id"),
            D.DELIVERY,
        ),
        ["message_id"],
    )
    return per_message.groupBy("dt", "destination").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("Id").alias("ids")
    )


# Reference SQL (DuckDB, tables as views under their names) for promote_attributes.
PROMOTE_ATTRIBUTES_SQL = """
SELECT message_id,
       any_value(attributes['object_type']) AS object_type,
       any_value(attributes['publisher']) AS publisher,
       any_value(attributes['origin']) AS origin,
       any_value(attributes['retry']) AS retry
FROM record_messages GROUP BY message_id
"""

# Reference SQL (DuckDB) for source_attributes.
SOURCE_ATTRIBUTES_SQL = "SELECT message_id, publish_time, data, attributes FROM record_messages"
