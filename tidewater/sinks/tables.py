"""Append-only Parquet tables whose schema grows, with the schema saved beside the data.

A table folder holds its data (partitioned, for example by ``dt`` and ``window``
or ``load_id``) and ``_schema/``: one JSON row per schema version. Readers use
the newest saved schema, so older files read NULL for added columns, nested
fields included, and files are never rewritten to widen them. The schema is
saved before the data it describes, so a reader never meets a column it cannot
type. Loads overwrite only their own partitions, which makes a replayed load
harmless.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tidewater.functions import json as J
from tidewater.operators import schema as S
from tidewater.operators.autodetect import quoted


def schema_path(table: str) -> str:
    return f"{table.rstrip('/')}/_schema"


def read_schema(spark: SparkSession, table: str, until: int | None = None) -> T.StructType | None:
    """Newest saved schema of ``table``, of the versions up to ``until``; None when there is none yet."""
    try:
        rows = spark.read.schema("version BIGINT, schema STRING").json(schema_path(table))
        if until is not None:
            rows = rows.where(F.col("version") <= until)
        latest = rows.orderBy(F.col("version").desc()).limit(1).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    if not latest:
        return None
    return T.StructType.fromJson(json.loads(latest[0]["schema"]))


def save_schema(spark: SparkSession, table: str, schema: T.StructType, version: int, cause: str | None = None) -> None:
    """Save a schema version (idempotent per version), with what made it necessary, for example a window."""
    row = spark.createDataFrame([(version, json.dumps(schema.jsonValue()), cause)], "version BIGINT, schema STRING, cause STRING")
    row.write.mode("overwrite").json(f"{schema_path(table)}/version={version}")


def struct_to_fields(table: str, schema: T.StructType) -> list[tuple]:
    """A saved table schema as field-list rows (table_name, path, field_type, mode)."""
    out = []
    kinds = {v: k for k, v in S.SPARK_TYPES.items()}

    def visit(prefix: list[str], field: T.StructField) -> None:
        dtype = field.dataType
        mode = "NULLABLE" if field.nullable else "REQUIRED"
        if isinstance(dtype, T.ArrayType):
            dtype, mode = dtype.elementType, "REPEATED"
        path = prefix + [field.name]
        if isinstance(dtype, T.StructType):
            out.append((table, path, "RECORD", mode))
            for child in dtype.fields:
                visit(path, child)
        else:
            out.append((table, path, kinds.get(dtype.simpleString(), "STRING"), mode))

    for f in schema.fields:
        visit([], f)
    return out


def fields_to_struct(rows: list[tuple]) -> T.StructType:
    """Field-list rows of one table (in order) as a StructType; REQUIRED fields are not nullable."""
    children: dict[tuple, list[tuple]] = {}
    for _, path, field_type, mode in rows:
        children.setdefault(tuple(path[:-1]), []).append((path[-1], field_type, mode, tuple(path)))

    def build(prefix: tuple) -> T.StructType:
        fields = []
        for name, field_type, mode, path in children.get(prefix, []):
            if field_type == "RECORD":
                dtype: T.DataType = build(path)
            else:
                dtype = T.DataType.fromDDL(S.SPARK_TYPES.get(field_type, "string"))
            if mode == "REPEATED":
                dtype = T.ArrayType(dtype, True)
            fields.append(T.StructField(name, dtype, mode != "REQUIRED"))
        return T.StructType(fields)

    return build(())


def schema_changes(spark: SparkSession, table: str) -> DataFrame:
    """What each saved version of a table's schema changed: ``version, cause, path, change, field_type, mode``.

    The first version lists its fields as start; later ones those they added or relaxed from
    REQUIRED to NULLABLE. Versions that changed nothing give no rows.
    """
    saved = spark.read.schema("version BIGINT, schema STRING, cause STRING").json(schema_path(table)).orderBy("version").collect()
    changes, before = [], None
    for row in saved:
        fields = {tuple(path): (kind, mode) for _, path, kind, mode in struct_to_fields(table, T.StructType.fromJson(json.loads(row["schema"])))}
        for path, (kind, mode) in fields.items():
            if before is None or path not in before:
                changes.append((row["version"], row["cause"], list(path), "start" if before is None else "added", kind, mode))
            elif (before[path][1], mode) == ("REQUIRED", "NULLABLE"):
                changes.append((row["version"], row["cause"], list(path), "relaxed", kind, mode))
        before = fields
    return spark.createDataFrame(changes, "version long, cause string, path array<string>, change string, field_type string, mode string")


def _merge_type(old: T.DataType, new: T.DataType) -> T.DataType:
    """Widen ``old`` by the fields of ``new``: existing fields keep type and order, new ones append."""
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        # Column names compare without case, as Spark resolves them; the first spelling stays.
        names = {f.name.lower() for f in old.fields}
        fields = [
            T.StructField(
                f.name,
                _merge_type(f.dataType, next((n.dataType for n in new.fields if n.name.lower() == f.name.lower()), f.dataType)),
                f.nullable,
                f.metadata,
            )
            for f in old.fields
        ]
        for f in new.fields:
            if f.name.lower() not in names:
                names.add(f.name.lower())
                fields.append(T.StructField(f.name, f.dataType, True))
        return T.StructType(fields)
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(_merge_type(old.elementType, new.elementType), True)
    return old


def evolve(old: T.StructType | None, new: T.StructType, relax: set[str] | None = None) -> T.StructType:
    """The table schema after a load: fields added (nullable) and, for ``relax``, required fields made nullable."""
    merged = new if old is None else _merge_type(old, new)
    relax = relax or set()
    return T.StructType([T.StructField(f.name, f.dataType, f.nullable or f.name in relax, f.metadata) for f in merged.fields])


# Column names the loaders add themselves; a payload key equal to one (ignoring case)
# is stored under the name with this prefix.
RESERVED_COLUMNS = ("dt", "load", "window", "load_id")
RENAMED_PREFIX = "payload_"


def column_name(key: str) -> str:
    """Table column for a top-level payload key."""
    return RENAMED_PREFIX + key if key.lower() in RESERVED_COLUMNS else key


def key_of(column: str) -> str:
    """Payload key of a table column (inverse of :func:`column_name`)."""
    if column.startswith(RENAMED_PREFIX) and column[len(RENAMED_PREFIX) :].lower() in RESERVED_COLUMNS:
        return column[len(RENAMED_PREFIX) :]
    return column


def type_text(kind: T.DataType) -> str:
    """Type text with quoted field names, so any payload key can be one."""
    if isinstance(kind, T.ArrayType):
        return f"array<{type_text(kind.elementType)}>"
    if isinstance(kind, T.StructType):
        return "struct<" + ",".join(f"{quoted(f.name)}:{type_text(f.dataType)}" for f in kind.fields) + ">"
    return kind.simpleString()


def typed_columns(records: DataFrame, schema: T.StructType, record: str = "record") -> list:
    """Columns of ``schema`` read from the VARIANT records; values that do not fit are NULL."""
    return [
        F.try_variant_get(F.col(record), J.key_path(key_of(f.name)), type_text(f.dataType)).alias(f.name)
        for f in schema.fields
        if f.name not in RESERVED_COLUMNS
    ]


def load(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    schema: T.StructType,
    partition_by: list[str],
    version: int,
) -> None:
    """Save ``schema`` as ``version``, then overwrite the partitions ``rows`` covers."""
    save_schema(spark, table, schema, version)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table)
    )


def read(spark: SparkSession, table: str, partitions: list[T.StructField] | None = None) -> DataFrame:
    """Read every file of ``table`` with its newest saved schema plus its ``partitions`` columns."""
    schema = read_schema(spark, table)
    if schema is None:
        raise ValueError(f"table {table} has no saved schema")
    full = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields] + list(partitions or []))
    return spark.read.schema(full).parquet(table)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a job's dataset; none while nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def schema_from_types(columns: list[tuple[str, str]]) -> T.StructType:
    """StructType from (name, Spark type text) pairs; every column nullable.

    Names that differ only by case cannot both be columns: the first in byte
    order is kept and the others are left out (their keys are reported by the
    key-collision report).
    """
    seen: set[str] = set()
    fields = []
    for name, text in sorted(columns):
        if name.lower() in seen:
            continue
        seen.add(name.lower())
        fields.append(T.StructField(name, T.DataType.fromDDL(text), True))
    return T.StructType(fields)
