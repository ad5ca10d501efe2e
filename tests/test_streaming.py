"""Streaming jobs on small made-up file streams: watermark drops, one emission per window, restarts."""

import json
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.sources import CHANGE_MESSAGES
from tidewater.streaming import windowed

# One file per micro-batch, made up for the test: (Id, v, publish time) on 2024-01-01.
FILES = [
    [("A", 1, "00:00:10"), ("A", 2, "00:00:50")],
    [("B", 3, "00:01:10")],
    [("B", 4, "00:02:10")],
    [("A", 5, "00:00:55")],
    [("C", 6, "00:03:10")],
]


def write_files(folder):
    os.makedirs(folder, exist_ok=True)
    mid = 0
    for i, rows in enumerate(FILES):
        batch = []
        for rid, v, hms in rows:
            mid += 1
            t = datetime.fromisoformat(f"2024-01-01T{hms}")
            batch.append((mid, t, t, json.dumps([{"Id": rid, "v": v}]).encode()))
        table = pa.table(
            {
                "message_id": pa.array([b[0] for b in batch], pa.int64()),
                "publish_time": pa.array([b[1] for b in batch], pa.timestamp("us", tz="UTC")),
                "received_at": pa.array([b[2] for b in batch], pa.timestamp("us", tz="UTC")),
                "data": pa.array([b[3] for b in batch], pa.binary()),
            }
        )
        path = os.path.join(folder, f"part-{i:02d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return mid


def stream(spark, folder):
    schema = CHANGE_MESSAGES
    cols = [f for f in schema.fields if f.name in ("message_id", "publish_time", "received_at", "data")]
    from pyspark.sql.types import StructType

    return spark.readStream.schema(StructType(cols)).option("maxFilesPerTrigger", 1).parquet(folder)


def test_keep_latest_stream_drops_late_rows_and_emits_once(spark, scratch):
    src = os.path.join(scratch, "in")
    write_files(src)
    out = os.path.join(scratch, "out")
    updates = windowed.latest_per_key_updates(stream(spark, src), minutes=1, delay_minutes=0)
    query = windowed.start(updates, out, os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    dropped = sum(
        op.get("numRowsDroppedByWatermark", 0) for p in query.recentProgress for op in p.get("stateOperators", [])
    )
    rows = spark.read.parquet(out).select("Id", "message_id").collect()
    got = sorted((r.Id, r.message_id) for r in rows)
    # (A, 2) from file 0, (B, 3) from file 1, (B, 4) from file 2; (A, 5) is late, (C, 6) stays open.
    assert got == [("A", 2), ("B", 3), ("B", 4)]
    assert dropped >= 1


def test_window_counts_stream(spark, scratch):
    src = os.path.join(scratch, "in")
    write_files(src)
    out = os.path.join(scratch, "out")
    updates = windowed.window_count_updates(stream(spark, src), minutes=1, delay_minutes=0)
    query = windowed.start(updates, out, os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    got = sorted((r.window_start.minute, r.records, r.messages) for r in spark.read.parquet(out).collect())
    assert got[0] == (0, 2, 2)


def survivors_by_rules(rows):
    """Survivors in plain Python: first delivery of each message, then the latest record per window and Id."""
    first = {}
    for row in rows:
        known = first.get(row["message_id"])
        order = (row["received_at"], row["publish_time"], bytes(row["data"]))
        if known is None or order < known[0]:
            first[row["message_id"]] = (order, row)
    latest = {}
    for _, row in first.values():
        try:
            records = json.loads(bytes(row["data"]).decode(), parse_constant=lambda x: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        for pos, record in enumerate(records if isinstance(records, list) else []):
            if isinstance(record, dict):
                at = row["publish_time"].timestamp()
                key = (int(at // 600), record["Id"] if isinstance(record.get("Id"), str) else None)
                latest[key] = max(latest.get(key, ()), (row["publish_time"], row["message_id"], pos))
    return {key: value[1:] for key, value in latest.items()}
