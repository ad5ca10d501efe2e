"""Watermark replay against a brute-force scan in arrival order."""

from datetime import datetime, timedelta

import duckdb

from tidewater.plans import lateness


def _brute_late(folder: str, delay_minutes: int):
    rows = duckdb.sql(
        f"select message_id, received_at::timestamp, publish_time::timestamp from '{folder}/change_messages.parquet'"
    ).fetchall()
    rows.sort(key=lambda r: r[1])
    late = set()
    best = None
    i = 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][1] == rows[i][1]:
            j += 1
        for mid, rec, pub in rows[i:j]:
            if best is not None and pub < best - timedelta(minutes=delay_minutes):
                late.add((mid, rec))
        for _, _, pub in rows[i:j]:
            best = pub if best is None or pub > best else best
        i = j
    return late, rows


def test_stream_late_data_matches_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        expected, _ = _brute_late(folder, 10)
        got = {(r.message_id, r.received_at) for r in lateness.stream_late_data(spark, folder).collect()}
        assert got == expected


def test_delay_sweep(spark, sf001):
    got = {r.delay_minutes: (r.late_rows, r.late_messages) for r in lateness.watermark_delay_sweep(spark, sf001).collect()}
    for delay in (0, 10, 1440):
        late, rows = _brute_late(sf001, delay)
        per_message = {}
        for mid, rec, _ in rows:
            per_message.setdefault(mid, []).append((mid, rec) in late)
        assert got[delay] == (len(late), sum(all(v) for v in per_message.values()))
    ordered = [got[d][0] for d in sorted(got)]
    assert ordered == sorted(ordered, reverse=True)


def test_record_accounting_law(spark, sf001):
    for r in lateness.record_accounting(spark, sf001).collect():
        assert r.records == r.surviving + r.superseded + r.late


def test_record_accounting_matches_python(spark, sf001):
    import json as _json
    from collections import defaultdict

    late, rows = _brute_late(sf001, 10)
    per_msg_late = defaultdict(list)
    for mid, rec, _ in rows:
        per_msg_late[mid].append((mid, rec) in late)
    msgs = {}
    for mid, pub, data in duckdb.sql(f"select message_id, publish_time::timestamp, data from '{sf001}/change_messages.parquet'").fetchall():
        msgs.setdefault(mid, (pub, bytes(data)))

    def refuse(c):
        raise ValueError(c)

    out = defaultdict(lambda: [0, 0, 0, 0, 0])
    groups = {}
    for mid, (pub, data) in msgs.items():
        dt = pub.strftime("%Y-%m-%d")
        o = out[dt]
        o[0] += 1
        try:
            v = _json.loads(data.decode("utf-8"), parse_constant=refuse)
        except (ValueError, UnicodeDecodeError):
            v = None
        if not isinstance(v, list):
            o[1] += 1
            continue
        is_late = all(per_msg_late[mid])
        for pos, e in enumerate(v):
            if not isinstance(e, dict):
                o[2] += 1
                continue
            o[3] += 1
            if is_late:
                o[4] += 1
                continue
            rid = e.get("Id") if isinstance(e.get("Id"), str) else None
            start = int(pub.timestamp()) // 600 if pub.tzinfo else int((pub - datetime(1970, 1, 1)).total_seconds()) // 600
            key = (start, rid)
            if key not in groups or (pub, mid, pos) > groups[key]:
                groups[key] = (pub, mid, pos)
    surviving = defaultdict(int)
    for pub, _, _ in groups.values():
        surviving[pub.strftime("%Y-%m-%d")] += 1
    expected = {
        dt: (o[0], o[1], o[2], o[3], o[4], surviving[dt], o[3] - o[4] - surviving[dt]) for dt, o in out.items()
    }
    got = {
        r.dt: (r.messages, r.invalid, r.bad_elements, r.records, r.late, r.surviving, r.superseded)
        for r in lateness.record_accounting(spark, sf001).collect()
    }
    assert got == expected


def test_stream_replays_match_python(spark, sf001):
    import json as _json
    from collections import defaultdict

    late, rows = _brute_late(sf001, 10)
    kept_ids = {mid for mid, rec, _ in rows if (mid, rec) not in late}
    msgs = {}
    for mid, pub, data in duckdb.sql(f"select message_id, publish_time::timestamp, data from '{sf001}/change_messages.parquet'").fetchall():
        msgs.setdefault(mid, (pub, bytes(data)))

    def refuse(c):
        raise ValueError(c)

    def records(ids):
        for mid in ids:
            pub, data = msgs[mid]
            try:
                v = _json.loads(data.decode("utf-8"), parse_constant=refuse)
            except (ValueError, UnicodeDecodeError):
                continue
            if isinstance(v, list):
                for pos, e in enumerate(v):
                    if isinstance(e, dict):
                        yield mid, pos, pub, (e.get("Id") if isinstance(e.get("Id"), str) else None)

    def latest(ids):
        best = {}
        for mid, pos, pub, rid in records(ids):
            key = (int((pub - datetime(1970, 1, 1)).total_seconds()) // 600 * 600, rid)
            if key not in best or (pub, mid, pos) > best[key]:
                best[key] = (pub, mid, pos)
        return {k: (v[1], v[2]) for k, v in best.items()}

    stream = latest(kept_ids)
    batch = latest(set(msgs))

    def epoch(t):
        return int((t - datetime(1970, 1, 1)).total_seconds())

    got = {(epoch(r.window_start), r.Id): (r.message_id, r.pos) for r in lateness.latest_per_key_stream(spark, sf001).collect()}
    assert got == stream
    expected = {k: (stream.get(k, (None, None)), v) for k, v in batch.items() if stream.get(k) != v}
    got = {
        (epoch(r.window_start), r.Id): ((r.stream_message_id, r.stream_pos), (r.batch_message_id, r.batch_pos))
        for r in lateness.late_window_corrections(spark, sf001).collect()
    }
    assert got == expected
    counts = defaultdict(lambda: [0, set()])
    for mid, pos, pub, rid in records(kept_ids):
        c = counts[int((pub - datetime(1970, 1, 1)).total_seconds()) // 600 * 600]
        c[0] += 1
        c[1].add(mid)
    got = {epoch(r.window_start): (r.records, r.messages) for r in lateness.window_counts_stream(spark, sf001).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in counts.items()}
