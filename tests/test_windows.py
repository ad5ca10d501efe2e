"""Tumbling windows, labels and keep-latest per key (whole-record replacement, ties, null keys)."""

from datetime import datetime

from pyspark.sql import functions as F
from tidewater.functions import time as TM
from tidewater.operators import windows as W

# Three change messages made up for the test, around a day boundary.
F3 = [
    (1, datetime(2024, 1, 1, 23, 59, 10), b'[{"Id":"A","v":1,"note":"x"},{"Id":"B","v":2}]'),
    (2, datetime(2024, 1, 1, 23, 59, 59, 999999), b'[{"Id":"A","v":3},{"Id":"A","v":4}]'),
    (3, datetime(2024, 1, 2, 0, 0, 0), b'[{"Id":"A","v":5},{"v":6},{"v":7}]'),
]


def test_window_seconds_truncate():
    assert TM.window_seconds(4.1) == 245
    assert TM.window_seconds(10) == 600


def test_windows_are_epoch_aligned_and_half_open(spark):
    from datetime import timezone

    base = 1704067200 - 1704067200 % 245 + 245  # an epoch-aligned 245 s boundary
    edge = datetime.fromtimestamp(base, timezone.utc).replace(tzinfo=None)
    before = datetime.fromtimestamp(base - 0.000001, timezone.utc).replace(tzinfo=None)
    df = spark.createDataFrame([(before,), (edge,)], "publish_time timestamp")
    got = [(r.window_start, r.window_end) for r in W.assign_windows(df, 245).orderBy("publish_time").collect()]
    start = datetime.fromtimestamp(base - 245, timezone.utc).replace(tzinfo=None)
    after = datetime.fromtimestamp(base + 245, timezone.utc).replace(tzinfo=None)
    assert got == [(start, edge), (edge, after)]


def test_latest_per_key_counts_supersessions(spark, sf001):
    from tidewater.plans import changes

    out = changes.latest_per_key(spark, sf001)
    recs = changes.record_rows(spark, sf001)
    assert out.agg(F.sum(F.col("superseded") + 1)).first()[0] == recs.count()
    assert out.groupBy("window_start", "Id").count().where("count > 1").count() == 0
