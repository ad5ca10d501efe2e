"""Time columns: tumbling windows, archive labels and text stamps (all UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# strftime("%Y-%m-%d %H:%M:%S.%f"): the publish_time stamp written into records
STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# strftime("%FT%TZ"): window bounds in archive labels
LABEL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
DAY_FORMAT = "yyyy-MM-dd"


def window_seconds(minutes: float) -> int:
    """Window size in whole seconds: minutes times 60, truncated (4.1 gives 245)."""
    seconds = int(minutes * 60)
    if seconds < 1:
        raise ValueError(f"window of {minutes} minutes is shorter than one second")
    return seconds


def tumbling(ts: Column | str, seconds: int) -> Column:
    """Epoch-aligned, half-open tumbling window ``struct<start, end>`` of ``ts``.

    Built on ``F.window`` so that a streaming aggregation keyed by it can use the
    watermark on ``ts`` to close windows and drop their state.
    """
    return F.window(ts, f"{seconds} seconds")


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``ts`` as plain arithmetic on microseconds."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, size))


def stamp(ts: Column | str) -> Column:
    return F.date_format(ts, STAMP_FORMAT)


def day(ts: Column | str) -> Column:
    return F.date_format(ts, DAY_FORMAT)


def window_label(prefix: str, start: Column, end: Column) -> Column:
    """``<prefix>-<start>-<end>`` with times as yyyy-MM-ddTHH:mm:ssZ."""
    return F.concat_ws("-", F.lit(prefix), F.date_format(start, LABEL_TIME_FORMAT), F.date_format(end, LABEL_TIME_FORMAT))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
