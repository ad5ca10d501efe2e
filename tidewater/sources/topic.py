"""Broker topics that carry several subscriptions, as streams of message envelopes.

A topic's rows hold ``subscription, message_id, value, timestamp, received_at`` and ``headers``,
a list of ``name`` and UTF-8 ``value`` pairs, as broker connectors deliver them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOPIC = (
    "subscription string, message_id long, value binary, timestamp timestamp, received_at timestamp, "
    "headers array<struct<name: string, value: binary>>"
)


def attributes(headers: Column) -> Column:
    """The attributes map of a list of headers; a repeated name keeps its last value, no headers give no attributes."""
    named = F.filter(headers, lambda x: x["name"].isNotNull())
    last = F.filter(named, lambda x, at: ~F.exists(F.slice(named, at + 2, F.greatest(F.size(named), F.lit(1))), lambda y: y["name"] == x["name"]))
    entries = F.transform(last, lambda x: F.struct(x["name"], x["value"].cast("string")))
    return F.coalesce(F.map_from_entries(entries), F.create_map().cast("map<string,string>"))


def envelopes(topic: DataFrame, subscription: str) -> DataFrame:
    """One subscription's messages: message_id, publish_time, received_at, data and attributes."""
    return topic.where(F.col("subscription") == subscription).select(
        "message_id", F.col("timestamp").alias("publish_time"), "received_at", F.col("value").alias("data"), attributes(F.col("headers")).alias("attributes")
    )
