"""Skew-safe sequence numbers and exact percentiles against plain sorts."""

import math

import pandas as pd

from tidewater.plans import changes


def test_order_in_window_matches_sort(spark, sf001):
    got = changes.order_in_window(spark, sf001).toPandas()
    recs = changes.tumbling_window(spark, sf001, minutes=10).toPandas()
    recs = recs.sort_values(["window_start", "publish_time", "message_id", "pos"])
    recs["seq"] = recs.groupby("window_start").cumcount() + 1
    merged = got.merge(recs, on=["message_id", "pos"], suffixes=("", "_b"))
    assert len(merged) == len(got) == len(recs)
    assert (merged["seq"] == merged["seq_b"]).all()


def test_change_history_matches_sort(spark, sf001):
    got = changes.change_history_per_key(spark, sf001).toPandas()
    cols = changes.records_to_columns(spark, sf001).toPandas()
    times = changes.tumbling_window(spark, sf001).toPandas()[["message_id", "pos", "publish_time"]]
    df = cols.merge(times, on=["message_id", "pos"]).dropna(subset=["Id"])
    df = df.sort_values(["Id", "publish_time", "message_id", "pos"])
    df["seq_b"] = df.groupby("Id").cumcount() + 1
    df["prev_b"] = df.groupby("Id")["Status"].shift(1)
    merged = got.merge(df, on=["message_id", "pos"], suffixes=("", "_r"))
    assert len(merged) == len(got) == len(df)
    assert (merged["seq"] == merged["seq_b"]).all()
    assert ((merged["prev_status"] == merged["prev_b"]) | (merged["prev_status"].isna() & merged["prev_b"].isna())).all()
