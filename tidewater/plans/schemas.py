"""Schema queries: profile the records, infer and merge schemas, find conflicts and collisions.

Records stay VARIANT; their paths are walked on executors
(:mod:`tidewater.operators.paths`) and only per-path aggregates are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators import decode as D
from tidewater.operators import paths as P
from tidewater.operators import schema as S
from tidewater.plans.changes import change_messages
from tidewater.plans.events import AGENT_STATUS, destination, record_messages
from tidewater.plans.inserts import event_depth
from tidewater.session import scratch_path, stored
from tidewater.sinks import tables as TB
from tidewater.sources import read_table

TRANSCRIPTS = "chat_transcripts"
EVENTS = "chat_events"
# Tables whose current schema table_bootstrap reports.
BOOTSTRAP_TABLES = ("chat_transcripts", "chat_events", "agent_status")
# Column names the loaders use themselves; payload keys must not collide with them.
RESERVED_NAMES = ("dt", "window", "load_id", "publish_time")


def change_depth(spark: SparkSession, tables_dir: str) -> int:
    """Deepest JSON nesting among change payloads (one more than their records), from the raw text."""
    msgs = read_table(spark, tables_dir, "change_messages", columns=["data"]).select(F.col("data").cast("string").alias("t"))
    return P.max_text_depth(msgs.where(F.is_valid_utf8("t")), "t")


def walk_changes(spark: SparkSession, tables_dir: str, stamped: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Path observations of every distinct change record."""
    recs = distinct_change_records(spark, tables_dir, stamped=stamped)
    return P.walk(recs, keep=keep, depth=change_depth(spark, tables_dir))


def distinct_change_records(spark: SparkSession, tables_dir: str, stamped: bool = False) -> DataFrame:
    """Change records once per (message_id, pos); with ``stamped``, publish_time set to the message time."""
    recs = D.change_records(change_messages(spark, tables_dir))
    if stamped:
        recs = recs.withColumn("record", D.record_with_stamp(F.col("record"), F.col("publish_time")))
    return D.distinct_on(recs.select("message_id", "pos", "publish_time", "record", D.DELIVERY), ["message_id", "pos"])


def distinct_event_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event payloads that are one JSON object, once per message, with their destination."""
    recs = D.single_records(record_messages(spark, tables_dir), keep=["message_id", "publish_time", "received_at", "attributes", "data"])
    recs = recs.withColumn("destination", destination())
    return D.distinct_on(recs, ["message_id"])


def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each kind of value occurs at each path of the change records."""
    return S.profile(walk_changes(spark, tables_dir))


def infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested field names, types and modes inferred from every (stamped) change record."""
    obs = walk_changes(spark, tables_dir, stamped=True)
    return S.infer(obs).select("path", "field_type", "mode", "conflict")


def infer_schema_keep_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As infer_schema, keeping STRING placeholders for null-only and []-only paths."""
    obs = walk_changes(spark, tables_dir, stamped=True)
    return S.infer(obs, keep_nulls=True).select("path", "field_type", "mode", "conflict")


def table_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "table_fields")


def table_bootstrap(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = BOOTSTRAP_TABLES) -> DataFrame:
    """Each target table's top-level fields as Spark types; a table without fields gives no row."""
    fields = table_fields(spark, tables_dir).where(F.col("table_name").isin(*tables))
    typed = S.spark_type_strings(fields)
    return typed.where(F.size("path") == 1).select(
        "table_name",
        F.col("path")[0].alias("name"),
        "position",
        "spark_type",
        (F.col("mode") != "REQUIRED").alias("nullable"),
    )


def schema_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transcript schema merged with the inferred one: kept, added or conflict per path."""
    obs = walk_changes(spark, tables_dir, stamped=True)
    inferred = S.infer(obs)
    table = S.table_schema(table_fields(spark, tables_dir), TRANSCRIPTS)
    return S.merge(inferred, table)


def schema_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths whose observed kinds cannot share one column, the kind chosen and values that disagree."""
    obs = walk_changes(spark, tables_dir, stamped=True)
    table = S.table_schema(table_fields(spark, tables_dir), TRANSCRIPTS)
    return S.conflicts(obs, table)


def evolve_relax_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """REQUIRED transcript columns that records leave absent or null, and their new mode."""
    required = [
        r["path"][0]
        for r in table_fields(spark, tables_dir)
        .where((F.col("table_name") == TRANSCRIPTS) & (F.col("mode") == "REQUIRED") & (F.size("path") == 1))
        .select("path")
        .collect()
    ]
    recs = distinct_change_records(spark, tables_dir, stamped=True)
    if not required:
        return spark.createDataFrame([], "name string, missing bigint, new_mode string")
    missing = recs.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("name"),
                        (J.field("record", name).isNull() | (F.schema_of_variant(J.field("record", name)) == "VOID")).alias("m"),
                    )
                    for name in required
                ]
            )
        ).alias("x")
    ).groupBy(F.col("x.name").alias("name")).agg(F.count_if("x.m").alias("missing"))
    return missing.select(
        "name", "missing", F.when(F.col("missing") > 0, F.lit("NULLABLE")).otherwise(F.lit("REQUIRED")).alias("new_mode")
    )


def agent_status_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the missing agent_status table from its first rows; return its columns, read from the saved schema.

    The schema is inferred from the records without null-only fields, and saved before the rows
    are loaded under it.
    """
    return table_columns(spark, create_agent_status(spark, tables_dir))


def create_agent_status(spark: SparkSession, tables_dir: str) -> str:
    """Infer and save the schema of agent_status, load its rows, and return the table's folder."""
    table = scratch_path(spark, AGENT_STATUS)
    recs = stored(distinct_event_records(spark, tables_dir).where(F.col("destination") == AGENT_STATUS).select("message_id", "record"), "agent-records")
    inferred = S.infer(P.walk(recs, depth=event_depth(spark, tables_dir))).select("path", "field_type", "mode").collect()
    fields = sorted((AGENT_STATUS, list(x["path"]), x["field_type"], x["mode"]) for x in inferred)
    schema = TB.fields_to_struct(fields)
    TB.save_schema(spark, table, schema, 0)
    if fields:
        recs.select(*TB.typed_columns(recs, schema)).write.mode("append").parquet(table)  # beside the schema
    return table


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """The top-level columns of a table's newest saved schema, in order: name, field_type, mode, position."""
    fields = [x for x in TB.struct_to_fields(AGENT_STATUS, TB.read_schema(spark, table)) if len(x[1]) == 1]
    rows = [(path[0], kind, "NULLABLE", place) for place, (_, path, kind, _) in enumerate(fields)]
    return spark.createDataFrame(rows, "name string, field_type string, mode string, position int")


def _string_classes(obs: DataFrame, source: str) -> DataFrame:
    strings = obs.where(F.col("kind").isin(*S.STRING_KINDS))
    cls = F.when(F.col("kind") == "TIMESTAMP", F.lit("timestamp")).when(F.col("kind") == "DATE", F.lit("date")).otherwise(F.lit("other"))
    return strings.groupBy(F.array_join("path", ".").alias("path"), cls.alias("class")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(source).alias("source"), "path", "class", "n"
    )


def timestamp_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layouts of string values at every path of both streams: timestamp, date or other."""
    changes = walk_changes(spark, tables_dir)
    events = P.walk(distinct_event_records(spark, tables_dir).select("message_id", "record"), depth=event_depth(spark, tables_dir))
    return _string_classes(changes, "change_messages").unionByName(_string_classes(events, "record_messages"))


def _collisions(keys: DataFrame, source: str) -> DataFrame:
    keys = keys.withColumn("folded", F.lower("key"))
    variants = keys.groupBy("folded").agg(F.sort_array(F.collect_set("key")).alias("variants"))
    per_record = keys.groupBy("rid", "folded").agg(F.count_distinct("key").alias("_n"))
    case = per_record.where(F.col("_n") > 1).groupBy("folded").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "collision", F.lit("case")
    )
    reserved = (
        per_record.where(F.col("folded").isin(*RESERVED_NAMES))
        .groupBy("folded")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("collision", F.lit("reserved"))
    )
    out = case.unionByName(reserved).join(variants, on="folded", how="inner")
    return out.select(F.lit(source).alias("source"), "folded", "collision", "variants", "records")


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys that differ only by case, or fold to a reserved column name, in both streams."""
    changes = distinct_change_records(spark, tables_dir).select(
        F.struct("message_id", "pos").alias("rid"), F.explode(F.map_keys(J.as_object("record"))).alias("key")
    )
    events = distinct_event_records(spark, tables_dir).select(
        F.struct("message_id", F.lit(0).alias("pos")).alias("rid"), F.explode(F.map_keys(J.as_object("record"))).alias("key")
    )
    return _collisions(changes, "change_messages").unionByName(_collisions(events, "record_messages"))
