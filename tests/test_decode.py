"""Strict decoding, unnesting and rejection of change payloads."""

import json
from datetime import datetime

import duckdb
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators import decode as D
from tidewater.plans import changes, lateness

# Payloads made up for the test; several are deliberately corrupted.
CASES = [
    (1, b'[{"Id":"A"},{"Id":"B"}]', None, "array"),
    (2, b"[]", None, "array"),
    (3, b'[{"Id":"A","v":1,"v":2}]', None, "array"),
    (4, b'[{"Id":"A"}', "bad_json", None),
    (5, b'[{"Id":"A"}] x', "bad_json", None),
    (6, b"", "bad_json", None),
    (7, b"\xff[]", "bad_utf8", None),
    (8, b'[{"Id":"A","v":NaN}]', "bad_json", None),
    (9, b'{"Id":"A"}', None, "object"),
    (10, b"3", None, "number"),
    (11, b"null", None, "null"),
    (12, b'""', None, "string"),
    (13, b'[{"Id":"A"},3]', None, "array"),
    (14, b"  [1] \n", None, "array"),
    (15, b"1 2", "bad_json", None),
    (16, b"   ", "bad_json", None),
    (17, b'[{"Id":"A","publish_time":"x"}]', None, "array"),
]


def messages(spark):
    t = datetime(2024, 1, 1, 12, 0, 0)
    return spark.createDataFrame(
        [(mid, t, t, data) for mid, data, _, _ in CASES],
        "message_id bigint, publish_time timestamp, received_at timestamp, data binary",
    )


def test_reason_and_kind(spark):
    got = {r.message_id: (r.reason, r.kind) for r in D.decode_messages(messages(spark)).collect()}
    assert got == {mid: (reason, kind) for mid, _, reason, kind in CASES}


def test_rejects_whole_messages_and_elements(spark):
    got = sorted((r.message_id, r.pos, r.reason) for r in D.rejected_changes(messages(spark)).collect())
    assert got == [
        (4, None, "bad_json"),
        (5, None, "bad_json"),
        (6, None, "bad_json"),
        (7, None, "bad_utf8"),
        (8, None, "bad_json"),
        (9, None, "not_array"),
        (10, None, "not_array"),
        (11, None, "not_array"),
        (12, None, "not_array"),
        (13, 1, "not_object"),
        (14, 0, "not_object"),
        (15, None, "bad_json"),
        (16, None, "bad_json"),
    ]


def test_records_keep_good_elements_and_last_repeated_key(spark):
    recs = D.change_records(messages(spark)).select(
        "message_id", "pos", J.string_field("record", "Id").alias("Id"), J.integer_field("record", "v").alias("v")
    )
    got = sorted(tuple(r) for r in recs.collect())
    assert got == [(1, 0, "A", None), (1, 1, "B", None), (3, 0, "A", 2), (13, 0, "A", None), (17, 0, "A", None)]


def test_stamp_replaces_payload_publish_time(spark):
    recs = D.stamp_publish_time(D.change_records(messages(spark)).where("message_id in (1, 17)"))
    got = {r.message_id: (r.overwritten, r.stamped, json.loads(r.j)["publish_time"]) for r in recs.select("*", F.to_json("record").alias("j")).collect()}
    assert got[17] == (True, "2024-01-01 12:00:00.000000", "2024-01-01 12:00:00.000000")
    assert got[1][0] is False


def _python_reason(data: bytes):
    def refuse(constant):
        raise ValueError(constant)

    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        value = json.loads(text, parse_constant=refuse)
    except ValueError:
        return "bad_json", None
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return None, kinds.get(type(value), "number")


def test_decode_json_matches_python_on_whole_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = duckdb.sql(f"select message_id, data from '{folder}/change_messages.parquet'").fetchall()
        expected = {mid: _python_reason(bytes(data)) for mid, data in rows}
        got = {r.message_id: (r.reason, r.kind) for r in changes.decode_json(spark, folder).collect()}
        assert got == expected


def test_a_message_is_its_first_delivery(spark, odd):
    """Queries agree on the messages whose deliveries disagree, whatever the partition count."""
    rows = duckdb.sql(f"SELECT message_id, received_at, publish_time, data FROM '{odd}/change_messages.parquet'").fetchall()
    first = {}
    for mid, *delivery in rows:
        first[mid] = min(first.get(mid, delivery), delivery)
    elements, rejected = {}, set()
    for mid, (_, _, data) in first.items():
        reason, kind = _python_reason(data)
        if kind != "array":
            rejected.add((mid, None, reason or "not_array"))
            continue
        elements[mid] = json.loads(data)
        rejected |= {(mid, pos, "not_object") for pos, x in enumerate(elements[mid]) if not isinstance(x, dict)}
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        got = {r.message_id: r.kind for r in changes.decode_json(spark, odd).collect()}
        assert {mid for mid, kind in got.items() if kind == "array"} == set(elements)
        exploded = [(r.message_id, r.pos) for r in changes.explode_changes(spark, odd).collect()]
        assert sorted(exploded) == sorted((mid, pos) for mid, xs in elements.items() for pos in range(len(xs)))
        assert {(r.message_id, r.pos, r.reason) for r in changes.invalid_messages(spark, odd).collect()} == rejected
        days = lateness.record_accounting(spark, odd).collect()
        assert sum(r.messages for r in days) == len(first)
        assert sum(r.records for r in days) == sum(isinstance(x, dict) for xs in elements.values() for x in xs)
