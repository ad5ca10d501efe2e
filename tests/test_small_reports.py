"""Reports and quarantines against plain Python over the odd tables."""

import json

from tidewater.plans import archive, lateness


def first_payloads(spark, folder):
    first = {}
    for r in spark.read.parquet(f"{folder}/change_messages.parquet").select("message_id", "received_at", "publish_time", "data").collect():
        order = (r.received_at, r.publish_time, bytes(r.data))
        first[r.message_id] = min(first.get(r.message_id, order), order)
    return {k: v[2] for k, v in first.items()}


def fail(text):
    raise ValueError(text)


def decoded(data):
    return json.loads(data.decode(), parse_constant=fail)


def test_late_deliveries_follow_the_running_watermark(spark, odd):
    rows = spark.read.parquet(f"{odd}/change_messages.parquet").select("message_id", "received_at", "publish_time").collect()
    expected, newest, group, at = set(), None, None, None
    for r in sorted(rows, key=lambda x: x.received_at):
        if r.received_at != at:
            newest, at = max(x for x in (newest, group) if x) if newest or group else None, r.received_at
        if newest and (newest - r.publish_time).total_seconds() > 600:
            expected.add(tuple(r))
        group = max(group or r.publish_time, r.publish_time)
    found = lateness.stream_late_data(spark, odd).select("message_id", "received_at", "publish_time").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_archive_quarantine_and_backfill(spark, odd):
    lines = spark.read.parquet(f"{odd}/archive_lines.parquet").collect()
    bad = {(r.file_path, r.line_no): r.reason for r in archive.archive_quarantine(spark, odd).collect()}
    latest = {}
    for r in lines:
        if (r.file_path, r.line_no) in bad:
            continue
        record = decoded(r.line.encode())
        window = r.file_path.rsplit("/", 1)[1].rsplit("-", 2)[0]
        key, order = (window, record["Id"]), (record["publish_time"], r.file_path, r.line_no)
        latest[key] = max(latest.get(key, ("",)), order)
    found = {(r.window, r.Id): r.publish_time.strftime("%Y-%m-%d %H:%M:%S.%f") for r in archive.archive_backfill_load(spark, odd).collect()}
    assert found == {k: v[0] for k, v in latest.items()}
