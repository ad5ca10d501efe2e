"""Field profile and inference against a plain Python walk of the same records."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import duckdb

from tidewater.plans import schemas

TS = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
DT = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _real_instant(s):
    base = s[:19].replace("T", " ")
    try:
        datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    zone = s[19:].split("Z")[0]
    m = re.search(r"([+-])(\d{2}):(\d{2})$", s)
    return not m or (int(m.group(2)) <= 18 and int(m.group(3)) < 60) or zone == ""


def kind(v):
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "BOOLEAN"
    if isinstance(v, int):
        return "INTEGER" if -(2**63) <= v < 2**63 else "FLOAT"
    if isinstance(v, float):
        return "FLOAT"
    if isinstance(v, str):
        if TS.match(v) and _real_instant(v):
            return "TIMESTAMP"
        if DT.match(v):
            try:
                date.fromisoformat(v)
                return "DATE"
            except ValueError:
                return "STRING"
        return "STRING"
    if isinstance(v, dict):
        return "RECORD" if v else "EMPTY_RECORD"
    return "ARRAY" if v else "EMPTY_ARRAY"


def observe(value, path, repeated, out):
    out[(tuple(path), repeated, kind(value))] += 1
    if isinstance(value, dict):
        for k, v in value.items():
            observe(v, path + [k], False, out)
    elif isinstance(value, list):
        for e in value:
            observe(e, path, True, out)


def records(folder):
    def refuse(c):
        raise ValueError(c)

    seen = {}
    for mid, data in duckdb.sql(f"select message_id, data from '{folder}/change_messages.parquet'").fetchall():
        seen.setdefault(mid, bytes(data))
    for data in seen.values():
        try:
            v = json.loads(data.decode("utf-8"), parse_constant=refuse)
        except ValueError:
            continue
        if isinstance(v, list):
            for e in v:
                if isinstance(e, dict):
                    yield e


def test_field_profile_matches_python_walk(spark, sf001):
    expected = Counter()
    for rec in records(sf001):
        for k, v in rec.items():
            observe(v, [k], False, expected)
    got = {(tuple(r.path), r.repeated, r.kind): r.n for r in schemas.field_profile(spark, sf001).collect()}
    assert got == dict(expected)


def test_inferred_paths_are_the_paths_with_values(spark, sf001):
    real = defaultdict(set)
    for rec in records(sf001):
        counts = Counter()
        for k, v in rec.items():
            observe(v, [k], False, counts)
        for (path, _, k) in counts:
            if k not in ("NULL", "EMPTY_ARRAY", "EMPTY_RECORD", "ARRAY"):
                real[path].add(k)
    got = {tuple(r.path) for r in schemas.infer_schema(spark, sf001).collect()}
    assert got == set(real) | {("publish_time",)}


def _merge(kinds):
    if len(kinds) <= 1:
        return next(iter(kinds), None)
    if kinds <= {"INTEGER", "FLOAT"}:
        return "FLOAT"
    if kinds <= {"STRING", "DATE", "TIMESTAMP"}:
        return "STRING"
    return None


REAL = {"BOOLEAN", "INTEGER", "FLOAT", "TIMESTAMP", "DATE", "STRING", "RECORD"}


def python_inference(sf001):
    """Inferred fields and per-path kinds of the stamped change records, by the stated rules."""
    stats = defaultdict(lambda: {"counts": Counter(), "singles": 0, "arrays": 0, "aoa": 0, "mixed": 0})
    siblings = defaultdict(set)

    def visit(value, path, repeated):
        k = kind(value)
        s = stats[tuple(path)]
        siblings[tuple(path[:-1])].add(path[-1])
        if k in REAL:
            s["counts"][k] += 1
            if not repeated:
                s["singles"] += 1
        if not repeated and k in ("ARRAY", "EMPTY_ARRAY"):
            s["arrays"] += 1
            elems = [kind(e) for e in value]
            if any(e in ("ARRAY", "EMPTY_ARRAY") for e in elems):
                s["aoa"] += 1
            real = {e for e in elems if e in REAL}
            if len(real) > 1 and _merge(real) is None:
                s["mixed"] += 1
        if isinstance(value, dict):
            for k2, v2 in value.items():
                visit(v2, path + [k2], False)
        elif isinstance(value, list):
            for e in value:
                visit(e, path, True)

    for rec in records(sf001):
        rec = dict(rec)
        rec["publish_time"] = "2026-03-01 00:00:00.000000"
        for k, v in rec.items():
            visit(v, [k], False)
    expected = {}
    for path, s in stats.items():
        kinds = set(s["counts"])
        if not kinds:
            continue
        folded = [n for n in siblings[path[:-1]] if n.lower() == path[-1].lower()]
        conflict = _merge(kinds) is None or (s["singles"] and s["arrays"]) or s["aoa"] or s["mixed"] or len(folded) > 1
        ftype = sorted(s["counts"].items(), key=lambda kv: (-kv[1], kv[0]))[0][0] if conflict else _merge(kinds)
        mode = "REPEATED" if s["arrays"] and s["arrays"] >= s["singles"] else "NULLABLE"
        expected[path] = (ftype, mode, bool(conflict))
    return expected, {p: set(s["counts"]) for p, s in stats.items()}


def test_infer_schema_matches_python_rules(spark, sf001):
    expected, _ = python_inference(sf001)
    got = {tuple(r.path): (r.field_type, r.mode, r.conflict) for r in schemas.infer_schema(spark, sf001).collect()}
    assert got == expected


def _fits(k, t):
    return k == t or (k == "INTEGER" and t == "FLOAT") or (k == "DATE" and t == "TIMESTAMP") or (
        k in ("STRING", "DATE", "TIMESTAMP") and t == "STRING"
    )


def test_schema_merge_matches_python_rules(spark, sf001):
    inferred, _ = python_inference(sf001)
    table = {
        tuple(p): (t, pos)
        for name, p, t, pos in duckdb.sql(
            f"select table_name, path, field_type, position from '{sf001}/table_fields.parquet'"
        ).fetchall()
        if name == "chat_transcripts"
    }
    last = max(pos for _, pos in table.values())
    folded = {(*p[:-1], p[-1].lower()) for p in table}
    expected = {}
    for path in sorted(set(inferred) | set(table), key=len):
        t = table.get(path)
        b = inferred.get(path)
        if b is None:
            status = "kept"
        elif t is None:
            parent = expected.get(path[:-1])
            closed = len(path) > 1 and (parent[2] == "conflict" or (parent[0] or parent[1]) != "RECORD")
            status = "conflict" if b[2] or closed or (*path[:-1], path[-1].lower()) in folded else "added"
        else:
            status = "kept" if b[0] == t[0] or (b[0], t[0]) in (("INTEGER", "FLOAT"), ("DATE", "TIMESTAMP")) else "conflict"
        expected[path] = [t[0] if t else None, b[0] if b else None, status, t[1] if t else None]
    added_top = sorted(p[0] for p, v in expected.items() if v[2] == "added" and len(p) == 1)
    for i, name in enumerate(added_top):
        expected[(name,)][3] = last + 1 + i
    got = {tuple(r.path): [r.table_type, r.batch_type, r.status, r.position] for r in schemas.schema_merge(spark, sf001).collect()}
    assert got == expected
