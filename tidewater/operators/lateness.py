"""Watermark lateness, replayed exactly over stored rows in arrival order.

A stream with ``withWatermark(event, delay)`` drops a row when its event time is
before the watermark: the greatest event time seen so far minus ``delay``. Over
stored rows, "seen so far" means rows with a strictly smaller arrival time. This
is a running maximum over a global order, computed without a single-partition
window:

1. rows are cut into arrival buckets (``bucket_seconds`` of arrival time);
2. inside a bucket, a window over the bucket's rows gives the running maximum of
   strictly earlier arrivals (a range frame ending one microsecond before);
3. across buckets, the per-bucket maxima form a small table (one row per bucket,
   bounded by the time span, not the data volume) whose running maximum is
   joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_watermark(
    rows: DataFrame,
    arrival: str = "received_at",
    event: str = "publish_time",
    bucket_seconds: int = 60,
) -> DataFrame:
    """Add ``max_event_before``: the greatest ``event`` among rows that arrived strictly earlier."""
    us = F.unix_micros(F.col(arrival))
    rows = rows.withColumn("_arr_us", us).withColumn("_abucket", F.floor(F.col("_arr_us") / F.lit(bucket_seconds * 1_000_000)))
    inside = Window.partitionBy("_abucket").orderBy("_arr_us").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_max_inside", F.max(event).over(inside))

    per_bucket = rows.groupBy("_abucket").agg(F.max(event).alias("_bucket_max"))
    # One row per arrival bucket: a single ordered window over this small table.
    running = Window.orderBy("_abucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_bucket.withColumn("_max_earlier", F.max("_bucket_max").over(running)).drop("_bucket_max")

    out = rows.join(earlier, on="_abucket", how="left")
    return out.withColumn("max_event_before", F.greatest("_max_inside", "_max_earlier")).drop(
        "_arr_us", "_abucket", "_max_inside", "_max_earlier"
    )


def late_rows(rows: DataFrame, delay_seconds: int, event: str = "publish_time") -> DataFrame:
    """Rows of :func:`with_watermark` output that a watermark of ``delay_seconds`` drops.

    Adds ``watermark``; the first arrivals have none and are never late.
    """
    wm = F.col("max_event_before") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return rows.withColumn("watermark", wm).withColumn("late", F.coalesce(F.col(event) < F.col("watermark"), F.lit(False)))
