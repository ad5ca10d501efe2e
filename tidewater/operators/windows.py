"""Tumbling windows, keep-latest per key and window, and window batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import time as TM

# Order that decides the latest record: publish time, then message id, then position.
LATEST_ORDER = ("publish_time", "message_id", "pos")


def assign_windows(df: DataFrame, seconds: int, ts: str = "publish_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned tumbling window of ``ts``."""
    start = TM.window_start(ts, seconds)
    return df.withColumn("window_start", start).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros(F.col("window_start")) + F.lit(seconds * 1_000_000))
    )


def label_windows(df: DataFrame, prefix: str) -> DataFrame:
    """Add ``dt`` (the window start's UTC date) and ``label`` ``<prefix>-<start>-<end>``."""
    return df.withColumn("dt", TM.day("window_start")).withColumn(
        "label", TM.window_label(prefix, F.col("window_start"), F.col("window_end"))
    )


def latest_per_key(
    records: DataFrame,
    group: list[str],
    carry: list[str],
    order: tuple[str, ...] = LATEST_ORDER,
    count_as: str | None = None,
) -> DataFrame:
    """Per group, the row with the greatest ``order``; ``carry`` columns come from it.

    Uses ``max_by`` so the aggregate is partial before the shuffle: a hot key is
    reduced to one candidate per input partition, never gathered into one task.
    Redelivered copies of a record tie on the whole order and carry equal values,
    so the winner does not depend on them; ``count_as`` counts rows, so pass
    deduplicated records when the count matters.
    """
    wanted = list(dict.fromkeys(list(order) + carry))
    aggs = [F.max_by(F.struct(*wanted), F.struct(*order)).alias("_winner")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = records.groupBy(*group).agg(*aggs)
    return out.select(*group, *[F.col(f"_winner.{c}").alias(c) for c in carry], *([count_as] if count_as else []))
