"""Queries over the change subscription: decoding, unnesting, windows, keep-latest.

The change subscription delivers JSON arrays of full record images of chat
transcripts, keyed by ``Id``. These queries are the compaction job's building
blocks and the reports built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions import time as TM
from tidewater.operators import decode as D
from tidewater.operators import ranking as R
from tidewater.operators import windows as W
from tidewater.session import stored
from tidewater.sources import read_messages

TEN_MINUTES = 600
DAY = 86_400


def change_messages(spark: SparkSession, tables_dir: str, attributes: bool = False) -> DataFrame:
    """Landed change messages, each as first delivered: ``message_id, publish_time, received_at, data``."""
    return D.first_deliveries(read_messages(spark, tables_dir, "change_messages", with_attributes=attributes, verify=False))


def record_rows(spark: SparkSession, tables_dir: str, **fields) -> DataFrame:
    """Distinct change records as ``message_id, pos, publish_time`` plus ``fields``.

    ``fields`` maps output names to functions of the record column. Redeliveries
    collapse on (message_id, pos) after this narrow projection, so the shuffle
    never carries payloads.
    """
    recs = D.change_records(change_messages(spark, tables_dir))
    cols = [fn(F.col("record")).alias(name) for name, fn in fields.items()]
    return D.distinct_on(recs.select("message_id", "pos", "publish_time", *cols, D.DELIVERY), ["message_id", "pos"])


def source_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed change messages with the declared envelope schema, every stored row.

    Fails when the files store a declared column as another type. The same reader
    with ``streaming=True`` gives the stream; its final rows equal this batch.
    """
    return read_messages(spark, tables_dir, "change_messages", with_attributes=False, verify=True)


def decode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every change payload: valid JSON of some kind, bad UTF-8 or bad JSON."""
    decoded = D.decode_messages(change_messages(spark, tables_dir))
    out = decoded.select(
        "message_id",
        F.col("reason").isNull().alias("valid"),
        "reason",
        "kind",
        D.DELIVERY,
    )
    return D.distinct_on(out, ["message_id"])


def explode_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each valid change array, with its position, kind and Id."""
    decoded = D.decode_messages(change_messages(spark, tables_dir))
    elements = D.explode_elements(decoded, ["message_id", "publish_time"])
    out = elements.select(
        "message_id",
        F.col("pos").cast("int").alias("pos"),
        "publish_time",
        F.col("element_kind").alias("kind"),
        F.when(F.col("element_kind") == "object", J.string_field("element", "Id")).alias("Id"),
        D.DELIVERY,
    )
    return D.distinct_on(out, ["message_id", "pos"])


def stamp_publish_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's publish_time stamp text, and whether it replaced a payload key."""
    recs = D.change_records(change_messages(spark, tables_dir))
    out = recs.select(
        "message_id",
        F.col("pos").cast("int").alias("pos"),
        TM.stamp("publish_time").alias("stamped"),
        J.has_key("record", "publish_time").alias("overwritten"),
        D.DELIVERY,
    )
    return D.distinct_on(out, ["message_id", "pos"])


def invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the messages and array elements that cannot become records, with reason and original bytes."""
    rejected = D.rejected_changes(change_messages(spark, tables_dir), keep=["message_id", "publish_time", "data"])
    out = rejected.select("message_id", F.col("pos").cast("int").alias("pos"), "publish_time", "reason", "data", D.DELIVERY)
    return stored(D.distinct_on(out, ["message_id", "pos"]), "quarantine").drop("data")


def records_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ragged change records as typed columns; absent keys and values of another kind are NULL."""
    recs = D.change_records(change_messages(spark, tables_dir))
    out = recs.select(
        "message_id",
        F.col("pos").cast("int").alias("pos"),
        J.string_field("record", "Id").alias("Id"),
        J.string_field("record", "Status").alias("Status"),
        J.string_field("record", "Channel").alias("Channel"),
        J.integer_field("record", "WaitTime").alias("WaitTime"),
        J.integer_field("record", "ChatDuration").alias("ChatDuration"),
        J.boolean_field("record", "IsDeleted").alias("IsDeleted"),
        J.timestamp_field("record", "LastModifiedDate").alias("LastModifiedDate"),
        D.DELIVERY,
    )
    return D.distinct_on(out, ["message_id", "pos"])


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message: how often and when it was delivered. Payloads are not read."""
    msgs = read_messages(spark, tables_dir, "change_messages", with_attributes=False, verify=False)
    return msgs.groupBy("message_id").agg(
        F.min("publish_time").alias("publish_time"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def daily_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest state of each chat Id on each UTC day.

    One row per day and Id (a missing or non-string Id is one null group): the
    record with the greatest (publish_time, message_id, pos) and its Status.
    Keep-latest is duplicate-insensitive, so redeliveries need no separate pass.
    """
    recs = D.change_records(change_messages(spark, tables_dir))
    recs = recs.select(
        TM.day("publish_time").alias("dt"),
        J.string_field("record", "Id").alias("Id"),
        "message_id",
        F.col("pos").cast("int").alias("pos"),
        "publish_time",
        J.string_field("record", "Status").alias("Status"),
    )
    return W.latest_per_key(recs, ["dt", "Id"], ["message_id", "pos", "publish_time", "Status"])


def tumbling_window(spark: SparkSession, tables_dir: str, minutes: float = 4.1) -> DataFrame:
    """Every record's epoch-aligned tumbling window, size given in fractional minutes."""
    seconds = TM.window_seconds(minutes)
    recs = record_rows(spark, tables_dir)
    out = W.assign_windows(recs, seconds)
    return out.select("message_id", F.col("pos").cast("int").alias("pos"), "publish_time", "window_start", "window_end")


def window_batches(spark: SparkSession, tables_dir: str, minutes: float = 10) -> DataFrame:
    """Per ten-minute window: records, distinct messages and distinct string Ids."""
    seconds = TM.window_seconds(minutes)
    recs = record_rows(spark, tables_dir, Id=lambda r: J.string_field(r, "Id"))
    out = W.assign_windows(recs, seconds).groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("message_id").alias("messages"),
        F.count_distinct("Id").alias("ids"),
    )
    return out


def window_labels(spark: SparkSession, tables_dir: str, minutes: float = 10, prefix: str = "chat") -> DataFrame:
    """Archive date and file label of every window holding a record."""
    seconds = TM.window_seconds(minutes)
    recs = D.change_records(change_messages(spark, tables_dir))
    starts = W.assign_windows(recs.select("publish_time"), seconds).select("window_start", "window_end").distinct()
    return W.label_windows(starts, prefix).select("window_start", "dt", "label")


def order_in_window(spark: SparkSession, tables_dir: str, minutes: float = 10) -> DataFrame:
    """Each record's 1-based position in its window, oldest first, as the archive writes them.

    Numbered per (window, minute of publish time) in parallel plus per-minute
    offsets, so a busy window is not sorted in one task.
    """
    seconds = TM.window_seconds(minutes)
    recs = W.assign_windows(record_rows(spark, tables_dir), seconds)
    bucket = F.floor(F.unix_micros("publish_time") / F.lit(60_000_000))
    out = R.sequence_within(recs, ["window_start"], ["publish_time", "message_id", "pos"], bucket)
    return out.select("window_start", "message_id", F.col("pos").cast("int").alias("pos"), "seq")


def latest_per_key(spark: SparkSession, tables_dir: str, minutes: float = 10) -> DataFrame:
    """Latest whole record per Id per ten-minute window, and how many records it supersedes."""
    seconds = TM.window_seconds(minutes)
    recs = W.assign_windows(record_rows(spark, tables_dir, Id=lambda r: J.string_field(r, "Id")), seconds)
    out = W.latest_per_key(recs, ["window_start", "Id"], ["message_id", "pos", "publish_time"], count_as="_n")
    return out.select(
        "window_start",
        "Id",
        "message_id",
        F.col("pos").cast("int").alias("pos"),
        "publish_time",
        (F.col("_n") - 1).alias("superseded"),
    )


def hot_key_report(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The chats with the most change records: rank, records, messages and share of all.

    Counting is a partial aggregate (skew-safe); only the top rows are sorted.
    """
    recs = record_rows(spark, tables_dir, Id=lambda r: J.string_field(r, "Id")).where(F.col("Id").isNotNull())
    total = recs.select(F.count(F.lit(1))).scalar()
    per_id = recs.groupBy("Id").agg(F.count(F.lit(1)).alias("records"), F.count_distinct("message_id").alias("messages"))
    top_ids = per_id.orderBy(F.col("records").desc(), F.col("Id").asc()).limit(top)
    ranked = top_ids.withColumn("rank", F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("Id").asc())))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "Id",
        "records",
        "messages",
        (F.col("records") / total).cast("double").alias("share"),
    )


def change_history_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chat's records in time order, each paired with the Status it replaced.

    Sequence numbers come from per-(Id, minute) numbering plus offsets, so a chat
    holding a large share of all records is still numbered in parallel.
    """
    recs = record_rows(
        spark,
        tables_dir,
        Id=lambda r: J.string_field(r, "Id"),
        Status=lambda r: J.string_field(r, "Status"),
    ).where(F.col("Id").isNotNull())
    bucket = F.floor(F.unix_micros("publish_time") / F.lit(60_000_000))
    out = R.sequence_within(recs, ["Id"], ["publish_time", "message_id", "pos"], bucket, carry=["Status"])
    return out.select(
        "Id",
        "seq",
        "message_id",
        F.col("pos").cast("int").alias("pos"),
        "publish_time",
        "Status",
        F.when(F.col("seq") > 1, F.col("prev_Status")).alias("prev_status"),
    )


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How chats move between statuses, from consecutive records of each chat."""
    hist = change_history_per_key(spark, tables_dir).where(F.col("seq") > 1)
    return hist.groupBy(F.col("prev_status").alias("from_status"), F.col("Status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("Id").alias("chats")
    )


# Reference SQL (DuckDB, tables as views under their names) for dedupe_redeliveries.
DEDUPE_REDELIVERIES_SQL = """
SELECT message_id, min(publish_time) AS publish_time, count(*)::BIGINT AS deliveries,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM change_messages GROUP BY message_id
"""

# Reference SQL (DuckDB) for source_messages.
SOURCE_MESSAGES_SQL = "SELECT message_id, publish_time, received_at, data FROM change_messages"
