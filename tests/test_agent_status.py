"""The agent_status table is created from its first rows, against plain Python."""

import json
import os

from tidewater.plans import schemas


def _objects(folder):
    import pyarrow.parquet as pq

    first = {}
    for row in pq.read_table(os.path.join(folder, "record_messages.parquet")).to_pylist():
        if dict(row["attributes"] or []).get("object_type") == "agent_status":
            try:
                value = json.loads(row["data"].decode())
            except ValueError:
                continue
            if isinstance(value, dict):
                first.setdefault(row["message_id"], value)
    return list(first.values())


def test_agent_status_is_created_and_loaded(spark, sf001):
    objects = _objects(sf001)
    names = sorted({key for x in objects for key, value in x.items() if value not in (None, [], {})}, key=str.encode)
    table = schemas.create_agent_status(spark, sf001)
    columns = schemas.table_columns(spark, table).collect()
    assert [(x.name, x.mode, x.position) for x in columns] == [(name, "NULLABLE", place) for place, name in enumerate(names)]
    loaded = schemas.TB.read(spark, table)
    assert loaded.count() == len(objects) > 0
    for name in names:
        assert loaded.where(loaded[f"`{name}`"].isNotNull()).count() == sum(x.get(name) is not None for x in objects)
