"""Whole query results against plain Python implementations of the same rules."""

import json
import re
from collections import defaultdict
from datetime import datetime, timezone

import duckdb

from tidewater.plans import archive, changes, events, state

STAMP = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$")


def _refuse(c):
    raise ValueError(c)


def _parse(raw):
    try:
        return True, json.loads(raw.decode("utf-8") if isinstance(raw, bytes) else raw, parse_constant=_refuse)
    except (ValueError, UnicodeDecodeError):
        return False, None


def _us(t):
    return int(t.replace(tzinfo=timezone.utc).timestamp() * 1_000_000) if t.tzinfo is None else int(t.timestamp() * 1_000_000)


def change_records(folder):
    msgs = {}
    for mid, pub, data in duckdb.sql(
        f"select message_id, publish_time::timestamp, data from '{folder}/change_messages.parquet'"
    ).fetchall():
        msgs.setdefault(mid, (pub, bytes(data)))
    out = []
    for mid, (pub, data) in msgs.items():
        ok, v = _parse(data)
        if ok and isinstance(v, list):
            for pos, e in enumerate(v):
                if isinstance(e, dict):
                    out.append((mid, pos, pub, e))
    return out


def _str(d, k):
    v = d.get(k)
    return v if isinstance(v, str) else None


def test_daily_latest_state(spark, sf001):
    best = {}
    for mid, pos, pub, rec in change_records(sf001):
        key = (pub.strftime("%Y-%m-%d"), _str(rec, "Id"))
        cand = ((pub, mid, pos), (mid, pos, pub, _str(rec, "Status")))
        if key not in best or cand[0] > best[key][0]:
            best[key] = cand
    expected = sorted(repr((k[0], k[1], *v[1])) for k, v in best.items())
    got = sorted(repr(tuple(r)) for r in changes.daily_latest_state(spark, sf001).collect())
    assert got == expected


def test_latest_per_key_and_window_batches(spark, sf001):
    groups = defaultdict(list)
    for mid, pos, pub, rec in change_records(sf001):
        start = _us(pub) // 600_000_000 * 600_000_000
        groups[(start, _str(rec, "Id"))].append((pub, mid, pos))
    expected = {k: (max(v)[1], max(v)[2], len(v) - 1) for k, v in groups.items()}
    got = {
        (_us(r.window_start), r.Id): (r.message_id, r.pos, r.superseded)
        for r in changes.latest_per_key(spark, sf001).collect()
    }
    assert got == expected
    per_window = defaultdict(lambda: [0, set(), set()])
    for mid, pos, pub, rec in change_records(sf001):
        w = per_window[_us(pub) // 600_000_000 * 600_000_000]
        w[0] += 1
        w[1].add(mid)
        if _str(rec, "Id") is not None:
            w[2].add(_str(rec, "Id"))
    got = {_us(r.window_start): (r.records, r.messages, r.ids) for r in changes.window_batches(spark, sf001).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2])) for k, v in per_window.items()}


def test_hot_key_report(spark, sf001):
    counts = defaultdict(lambda: [0, set()])
    for mid, pos, pub, rec in change_records(sf001):
        if _str(rec, "Id") is not None:
            counts[rec["Id"]][0] += 1
            counts[rec["Id"]][1].add(mid)
    total = sum(v[0] for v in counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1][0], kv[0].encode()))[:10]
    expected = [(i + 1, k, v[0], len(v[1]), v[0] / total) for i, (k, v) in enumerate(ranked)]
    got = [tuple(r) for r in changes.hot_key_report(spark, sf001).orderBy("rank").collect()]
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert all(abs(g[4] - e[4]) < 1e-12 for g, e in zip(got, expected))


def _archive_usable(folder):
    out = []
    for fp, ln, dt, line in duckdb.sql(f"select file_path, line_no, dt, line from '{folder}/archive_lines.parquet'").fetchall():
        ok, v = _parse(line)
        if not ok or not isinstance(v, dict) or not isinstance(v.get("Id"), str):
            continue
        p = v.get("publish_time")
        if not isinstance(p, str) or not STAMP.match(p):
            continue
        try:
            t = datetime.strptime(p, "%Y-%m-%d %H:%M:%S.%f")
        except ValueError:
            continue
        window = re.search(r"([^/]+)-(\d+)-(\d+)\.json\.gz$", fp).group(1)
        out.append((window, v["Id"], t, fp, ln, dt, _str(v, "Status")))
    return out


def test_archive_backfill_load(spark, sf001):
    best = {}
    for window, rid, t, fp, ln, dt, status in _archive_usable(sf001):
        cand = ((t, fp, ln), (dt, window, rid, t, status))
        if (window, rid) not in best or cand[0] > best[(window, rid)][0]:
            best[(window, rid)] = cand
    expected = sorted(repr(v[1]) for v in best.values())
    got = sorted(repr(tuple(r)) for r in archive.archive_backfill_load(spark, sf001).collect())
    assert got == expected


def test_route_by_object_type(spark, sf001):
    msgs = {}
    for mid, pub, data, attrs in duckdb.sql(
        f"select message_id, publish_time::timestamp, data, attributes from '{sf001}/record_messages.parquet'"
    ).fetchall():
        msgs.setdefault(mid, (pub, bytes(data), dict(attrs) if attrs else {}))
    groups = defaultdict(lambda: [0, set()])
    for mid, (pub, data, attrs) in msgs.items():
        dest = "agent_status" if attrs.get("object_type") == "agent_status" else "chat_events"
        g = groups[(pub.strftime("%Y-%m-%d"), dest)]
        g[0] += 1
        ok, v = _parse(data)
        if ok and isinstance(v, dict) and isinstance(v.get("Id"), str):
            g[1].add(v["Id"])
    got = {(r.dt, r.destination): (r.messages, r.ids) for r in events.route_by_object_type(spark, sf001).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in groups.items()}


def test_current_state_upsert(spark, sf001):
    seed = {}
    for rid, pub, load_id, status in duckdb.sql(
        f"select Id, publish_time::timestamp, load_id, Status from '{sf001}/loaded_records.parquet'"
    ).fetchall():
        if rid not in seed or (pub, load_id) > seed[rid][0]:
            seed[rid] = ((pub, load_id), status)
    change = {}
    for mid, pos, pub, rec in change_records(sf001):
        rid = _str(rec, "Id")
        if rid is None:
            continue
        if rid not in change or (pub, mid, pos) > change[rid][0]:
            change[rid] = ((pub, mid, pos), _str(rec, "Status"))
    expected = {}
    for rid in set(seed) | set(change):
        c, s = change.get(rid), seed.get(rid)
        if c and (not s or c[0][0] >= s[0][0]):
            expected[rid] = (c[0][0], "change", c[0][1], c[0][2], c[1])
        else:
            expected[rid] = (s[0][0], "table", None, None, s[1])
    got = {r.Id: (r.publish_time, r.source, r.message_id, r.pos, r.Status) for r in state.current_state_upsert(spark, sf001).collect()}
    assert got == expected


def _messages(folder, table="change_messages"):
    msgs = {}
    for mid, pub, data in duckdb.sql(f"select message_id, publish_time::timestamp, data from '{folder}/{table}.parquet'").fetchall():
        msgs.setdefault(mid, (pub, bytes(data)))
    return msgs


def test_invalid_messages_and_explode(spark, sf001):
    expected_bad, expected_elems = set(), {}
    for mid, (pub, data) in _messages(sf001).items():
        try:
            text = data.decode("utf-8")
        except UnicodeDecodeError:
            expected_bad.add((mid, None, "bad_utf8"))
            continue
        ok, v = _parse(text)
        if not ok:
            expected_bad.add((mid, None, "bad_json"))
        elif not isinstance(v, list):
            expected_bad.add((mid, None, "not_array"))
        else:
            for pos, e in enumerate(v):
                if not isinstance(e, dict):
                    expected_bad.add((mid, pos, "not_object"))
                kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(e), "number")
                expected_elems[(mid, pos)] = (kind, e.get("Id") if isinstance(e, dict) and isinstance(e.get("Id"), str) else None)
    got = {(r.message_id, r.pos, r.reason) for r in changes.invalid_messages(spark, sf001).collect()}
    assert got == expected_bad
    got = {(r.message_id, r.pos): (r.kind, r.Id) for r in changes.explode_changes(spark, sf001).collect()}
    assert got == expected_elems


def test_decode_single_record(spark, sf001):
    expected = {}
    for mid, (pub, data) in _messages(sf001, "record_messages").items():
        ok, v = _parse(data)
        if ok and isinstance(v, dict):
            expected[mid] = (_str(v, "Id"), _str(v, "event_type"), len(v))
    got = {r.message_id: (r.Id, r.event_type, r.n_keys) for r in events.decode_single_record(spark, sf001).collect()}
    assert got == expected


def test_archive_table_reconcile(spark, sf001):
    arch = defaultdict(set)
    for window, rid, *_ in _archive_usable(sf001):
        arch[window].add(rid)
    table = defaultdict(list)
    for window, rid, load_id in duckdb.sql(f'select "window", Id, load_id from \'{sf001}/loaded_records.parquet\'').fetchall():
        table[window].append((rid, load_id))
    expected = {}
    for w in set(arch) | set(table):
        rows = table.get(w, [])
        ids = {r for r, _ in rows}
        repeated = len(rows) - len(set(rows))
        missing = len(arch.get(w, set()) - ids)
        extra = len(ids - arch.get(w, set()))
        state_ = "missing" if not rows else "duplicated" if repeated else "partial" if missing else "extra" if extra else "ok"
        expected[w] = (len(arch.get(w, set())), len(rows), len(ids), missing, repeated, state_)
    got = {
        r.window: (r.archive_ids, r.table_rows, r.table_ids, r.missing_ids, r.repeated_rows, r.state)
        for r in archive.archive_table_reconcile(spark, sf001).collect()
    }
    assert got == expected


def _fits(k, t):
    return (
        k == t
        or (k == "INTEGER" and t == "FLOAT")
        or (k == "DATE" and t == "TIMESTAMP")
        or (k in ("STRING", "DATE", "TIMESTAMP") and t == "STRING")
        or (k == "EMPTY_RECORD" and t == "RECORD")
    )


def _first_violation(obj, schema):
    from test_profile_brute import kind

    found = []

    def visit(value, path, repeated):
        k = kind(value)
        key = tuple(path)
        if key in schema:
            t, m = schema[key]
            if not repeated and k != "NULL":
                ok = k in ("ARRAY", "EMPTY_ARRAY") if m == "REPEATED" else k not in ("ARRAY", "EMPTY_ARRAY") and _fits(k, t)
                if not ok:
                    found.append((0, ".".join(path)))
            if repeated and m == "REPEATED" and k != "NULL" and not _fits(k, t):
                found.append((0, ".".join(path)))
        elif not repeated and k not in ("NULL", "EMPTY_ARRAY", "EMPTY_RECORD"):
            found.append((2, ".".join(path)))
        if isinstance(value, dict):
            for kk, vv in value.items():
                visit(vv, path + [kk], False)
        elif isinstance(value, list):
            for e in value:
                visit(e, path, True)

    for kk, vv in obj.items():
        visit(vv, [kk], False)
    for p, (_, m) in schema.items():
        if m == "REQUIRED" and len(p) == 1 and obj.get(p[0]) is None:
            found.append((1, p[0]))
    return min(found) if found else None


def _auto_type(values):
    """Spark type text of a set of JSON values under the auto-detect rules (None if only empty)."""
    kinds = set()
    objects, arrays = [], []
    for v in values:
        if v is None or v == [] or v == {}:
            if isinstance(v, list):
                arrays.append(v)
            continue
        if isinstance(v, bool):
            kinds.add("boolean")
        elif isinstance(v, int) and -(2**63) <= v < 2**63:
            kinds.add("bigint")
        elif isinstance(v, (int, float)):
            kinds.add("double")
        elif isinstance(v, str):
            kinds.add("string")
        elif isinstance(v, dict):
            kinds.add("struct")
            objects.append(v)
        else:
            kinds.add("array")
            arrays.append(v)
    if not kinds:
        return None
    if kinds == {"bigint", "double"}:
        return "double"
    if len(kinds) > 1:
        return "string"
    kind = kinds.pop()
    if kind == "struct":
        keys = sorted({k for o in objects for k in o})
        parts = [(k, _auto_type([o.get(k) for o in objects if k in o])) for k in keys]
        return "struct<" + ",".join(f"{k}:{t}" for k, t in parts if t) + ">"
    if kind == "array":
        inner = _auto_type([e for a in arrays for e in a])
        return f"array<{inner}>" if inner else None
    return kind


def _empty(v):
    return v is None or v == [] or v == {}


def test_key_collisions_change_side(spark, sf001):
    from tidewater.plans import schemas

    variants = defaultdict(set)
    case = defaultdict(int)
    reserved = defaultdict(int)
    for mid, pos, pub, rec in change_records(sf001):
        folded = defaultdict(set)
        for k in rec:
            folded[k.lower()].add(k)
            variants[k.lower()].add(k)
        for f, ks in folded.items():
            if len(ks) > 1:
                case[f] += 1
            if f in ("dt", "window", "load_id", "publish_time"):
                reserved[f] += 1
    expected = {(f, "case"): (sorted(variants[f]), n) for f, n in case.items()}
    expected.update({(f, "reserved"): (sorted(variants[f]), n) for f, n in reserved.items()})
    got = {
        (r.folded, r.collision): (list(r.variants), r.records)
        for r in schemas.key_collisions(spark, sf001).collect()
        if r.source == "change_messages"
    }
    assert got == expected


def test_timestamp_format_audit(spark, sf001):
    from test_profile_brute import kind

    from tidewater.plans import schemas

    counts = defaultdict(int)

    def visit(source, value, path):
        k = kind(value)
        if k in ("STRING", "DATE", "TIMESTAMP"):
            counts[(source, ".".join(path), {"STRING": "other", "DATE": "date", "TIMESTAMP": "timestamp"}[k])] += 1
        if isinstance(value, dict):
            for k2, v2 in value.items():
                visit(source, v2, path + [k2])
        elif isinstance(value, list):
            for e in value:
                visit(source, e, path)

    for _, _, _, rec in change_records(sf001):
        for k, v in rec.items():
            visit("change_messages", v, [k])
    for mid, (pub, data) in _messages(sf001, "record_messages").items():
        ok, v = _parse(data)
        if ok and isinstance(v, dict):
            for k, x in v.items():
                visit("record_messages", x, [k])
    got = {(r.source, r.path, r["class"]): r.n for r in schemas.timestamp_format_audit(spark, sf001).collect()}
    assert got == dict(counts)
