"""Decode message payloads and unnest change arrays.

All steps are narrow (no shuffle): a payload is parsed once into VARIANT, and
records stay VARIANT until a sink needs typed columns, so payload drift never
changes a plan.

Redeliveries: rows sharing a ``message_id`` are one message. Where they disagree,
:func:`first_deliveries` keeps the first before anything is decoded; the rows left
decode to the same records. Operators here keep every row they get; callers
collapse copies with :func:`distinct_on` after projecting to the columns they need,
which keeps that shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions import time as TM
from tidewater.session import scratch_path


def decode_messages(messages: DataFrame, data: str = "data") -> DataFrame:
    """Add ``value`` (VARIANT or NULL), ``reason`` (bad_utf8, bad_json or NULL) and ``kind``.

    The parse runs inside a one-row generator: filters on ``kind`` or ``reason``
    cannot be pushed below a generator, so the optimizer never copies the parse
    into them. Generators evaluate a repeated expression each time, so the parsed
    wrapper is a column of its own before it is looked into: each payload is parsed
    exactly once.
    """
    text = J.payload_text(data)
    utf8_ok = J.is_utf8(text)
    parsed = messages.select(
        "*", F.inline(F.array(F.struct(utf8_ok.alias("_utf8"), F.when(utf8_ok, J.parse_wrapped(text)).alias("_wrapped"))))
    )
    parsed = parsed.select("*", F.inline(F.array(F.struct(J.unwrapped("_wrapped").alias("value"))))).drop("_wrapped")
    out = (
        parsed.withColumn("reason", J.decode_reason(F.col("_utf8"), F.col("value")))
        .withColumn("kind", F.when(F.col("value").isNotNull(), J.kind_from_text(J.payload_text(data))))
        .drop("_utf8")
    )
    if "received_at" in messages.columns and DELIVERY not in messages.columns:
        out = out.withColumn(DELIVERY, delivery_rank("received_at", data))
    return out


# Column ranking the stored rows of one message: its first delivery wins.
DELIVERY = "delivery"


def delivery_rank(received_at: str = "received_at", data: str = "data") -> Column:
    """Receive time, then a 64-bit hash of the payload: orders the rows sharing a message_id."""
    return F.struct(F.col(received_at).alias("received_at"), F.xxhash64(data).alias("h"))


def with_delivery(df: DataFrame, keep: list[str]) -> list[str]:
    """``keep`` plus the delivery rank when ``df`` carries it."""
    return keep + [DELIVERY] if DELIVERY in df.columns and DELIVERY not in keep else keep


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Without the rows that disagree with the first delivery of their message.

    First is the least receive time, then publish time, then payload bytes, then
    attributes. Rows equal to the first delivery stay, so messages delivered again
    unchanged, as almost all are, never shuffle their payloads: only hashes are
    compared. The first deliveries of the others are written as a table, whose size
    Spark then knows when it plans the join.
    """
    content = ["publish_time", "data"]
    if "attributes" in messages.columns:
        messages = messages.withColumn("_attributes", F.array_sort(F.map_entries("attributes")))
        content.append("_attributes")
    hashed = messages.select("message_id", F.xxhash64(*content).alias("h"))
    disputed = hashed.groupBy("message_id").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low <> high")
    order = F.struct("received_at", *content)
    first = messages.join(disputed, "message_id", "left_semi").groupBy("message_id").agg(F.min(order).alias("_first"))
    path = scratch_path(messages.sparkSession, "first-deliveries")
    first.write.parquet(path)
    first = messages.sparkSession.read.parquet(path)
    kept = messages.join(first, "message_id", "left").where(F.col("_first").isNull() | F.col("_first").eqNullSafe(order))
    return kept.drop("_first", "_attributes")


def first_per_message(messages: DataFrame) -> DataFrame:
    """One row per message: its first delivery, by receive time, then publish time, then payload bytes."""
    order = ["received_at", "publish_time", "data"]
    others = [c for c in messages.columns if c not in order and c != "message_id"]
    # A map has no order of its own; it only comes along.
    first = messages.groupBy("message_id").agg(F.min_by(F.struct(*order, *others), F.struct(*order)).alias("_first"))
    return first.select("message_id", "_first.*").select(*messages.columns)


def distinct_on(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key.

    With a ``delivery`` column the row of the first delivery wins (``min_by``),
    so the result does not depend on partitioning even when rows sharing a key
    disagree; the column is dropped. Without it, rows are taken to be copies and
    any one is kept. Either way the aggregate combines map-side, before the
    shuffle.
    """
    if DELIVERY not in df.columns:
        return df.dropDuplicates(keys)
    others = [c for c in df.columns if c not in keys and c != DELIVERY]
    if not others:
        return df.select(*keys).distinct()
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(DELIVERY)).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def explode_elements(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each valid array payload: ``pos``, ``element``, ``element_kind``.

    An empty array gives no row. ``keep`` lists envelope columns to carry along.
    Each element's kind is computed once, inside the explode.
    """
    keep = with_delivery(decoded, keep if keep is not None else ["message_id", "publish_time"])
    tagged = F.transform(J.as_array("value"), lambda x: F.struct(x.alias("element"), F.schema_of_variant(x).alias("_schema")))
    return (
        decoded.where(F.col("kind") == "array")
        .select(*keep, F.posexplode(tagged).alias("pos", "_e"))
        .select(*keep, "pos", "_e.element", J.kind_from_schema(F.col("_e._schema")).alias("element_kind"))
    )


def change_records(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records of change messages: the object elements of valid array payloads.

    Returns the ``keep`` envelope columns, ``pos`` and ``record`` (VARIANT object).
    """
    return records_of(decode_messages(messages), keep)


def records_of(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """:func:`change_records` of messages already decoded by :func:`decode_messages`."""
    keep = keep if keep is not None else ["message_id", "publish_time"]
    elements = explode_elements(decoded, keep)
    keep = with_delivery(decoded, keep)
    return elements.where(F.col("element_kind") == "object").select(*keep, "pos", F.col("element").alias("record"))


def single_records(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records of event messages: payloads that are exactly one JSON object, unnested never."""
    keep = keep if keep is not None else ["message_id", "publish_time"]
    decoded = decode_messages(messages)
    return decoded.where(F.col("kind") == "object").select(*with_delivery(decoded, keep), F.col("value").alias("record"))


def single_record_outcome(messages: DataFrame) -> DataFrame:
    """Decode event payloads: ``record`` for objects, ``reason`` bad_utf8, bad_json or not_object."""
    decoded = decode_messages(messages)
    reason = F.coalesce(F.col("reason"), F.when(F.col("kind") != "object", F.lit("not_object")))
    return decoded.withColumn("invalid_reason", reason).withColumn(
        "record", F.when(F.col("invalid_reason").isNull(), F.col("value"))
    )


def rejected_changes(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Change messages and elements that cannot become records, with ``reason`` and ``pos``.

    bad_utf8, bad_json and not_array reject a whole message (``pos`` NULL);
    not_object rejects one array element. An empty array is not rejected.
    """
    return rejects_of(decode_messages(messages), keep)


def rejects_of(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """:func:`rejected_changes` of messages already decoded by :func:`decode_messages`."""
    keep = keep if keep is not None else ["message_id", "publish_time"]
    elements_keep = keep
    keep = with_delivery(decoded, keep)
    whole = decoded.where(F.col("kind").isNull() | (F.col("kind") != "array")).select(
        *keep,
        F.lit(None).cast("int").alias("pos"),
        F.coalesce(F.col("reason"), F.lit("not_array")).alias("reason"),
    )
    elements = (
        explode_elements(decoded, elements_keep)
        .where(F.col("element_kind") != "object")
        .select(*keep, "pos", F.lit("not_object").alias("reason"))
    )
    return whole.unionByName(elements)


def stamp_publish_time(records: DataFrame, record: str = "record", ts: str = "publish_time") -> DataFrame:
    """Set each record's ``publish_time`` key to the message's time as text.

    The text is yyyy-MM-dd HH:mm:ss.ffffff in UTC; a payload key of that name is
    replaced. Adds ``stamped`` (the text) and ``overwritten`` (the record had that
    key, with any value, null included).
    """
    return (
        records.withColumn("overwritten", J.has_key(record, "publish_time"))
        .withColumn("stamped", TM.stamp(ts))
        .withColumn(record, record_with_stamp(F.col(record), F.col(ts)))
    )


def with_key_columns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``Id`` and ``Status``: their values when JSON strings (exact keys), else NULL."""
    return records.withColumn("Id", J.string_field(record, "Id")).withColumn("Status", J.string_field(record, "Status"))


def record_with_stamp(record: Column, ts: Column) -> Column:
    """The record as VARIANT with key publish_time set to the stamp text of ``ts``."""
    return entries_with_stamp(J.as_object(record), ts)


def entries_with_stamp(entries: Column, ts: Column) -> Column:
    """:func:`record_with_stamp` of a record given as map of its keys and values."""
    entries = F.map_filter(entries, lambda k, v: k != F.lit("publish_time"))
    stamp_value = F.try_variant_get(F.to_variant_object(F.struct(TM.stamp(ts).alias("publish_time"))), "$.publish_time", "variant")
    return F.to_variant_object(F.map_concat(entries, F.create_map(F.lit("publish_time"), stamp_value)))
