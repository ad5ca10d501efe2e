"""Declared schemas of the landed tables, and readers that enforce them.

Every reader takes the folder holding the tables (``<folder>/<name>.parquet``) and
reads with a declared schema, so a scan never infers types from the data and a
file whose columns disagree with the declaration fails loudly instead of
silently reading nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.session import prepare

_ATTRS = T.MapType(T.StringType(), T.StringType())

# Landed deliveries of the change subscription (arrays of change records).
CHANGE_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("attributes", _ATTRS),
    ]
)

# Landed deliveries of the event subscription (one JSON object each).
RECORD_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("attributes", _ATTRS),
    ]
)

# Field list of the target tables: one row per (possibly nested) field.
TABLE_FIELDS = T.StructType(
    [
        T.StructField("field_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("path", T.ArrayType(T.StringType())),
        T.StructField("field_type", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# One row per line of an archived gzip JSON-lines file.
ARCHIVE_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("dt", T.DateType()),
        T.StructField("line", T.StringType()),
    ]
)

_TRANSFER = T.StructType(
    [
        T.StructField("FromId", T.StringType()),
        T.StructField("ToId", T.StringType()),
        T.StructField("At", T.TimestampType()),
    ]
)

# Rows already loaded into chat_transcripts, with their load bookkeeping.
LOADED_RECORDS = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("window", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("Id", T.StringType()),
        T.StructField("Status", T.StringType()),
        T.StructField("ChatKey", T.StringType()),
        T.StructField("OwnerId", T.StringType()),
        T.StructField("ContactId", T.StringType()),
        T.StructField("AccountId", T.StringType()),
        T.StructField("RequestTime", T.TimestampType()),
        T.StructField("StartTime", T.TimestampType()),
        T.StructField("EndTime", T.TimestampType()),
        T.StructField("LastModifiedDate", T.TimestampType()),
        T.StructField("WaitTime", T.LongType()),
        T.StructField("ChatDuration", T.LongType()),
        T.StructField("Body", T.StringType()),
        T.StructField("Platform", T.StringType()),
        T.StructField("Browser", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("IpAddress", T.StringType()),
        T.StructField("IsDeleted", T.BooleanType()),
        T.StructField("Tags", T.ArrayType(T.StringType())),
        T.StructField("Transfers", T.ArrayType(_TRANSFER)),
        T.StructField("Survey", T.StructType([T.StructField("Score", T.LongType()), T.StructField("Comment", T.StringType())])),
        T.StructField("Notes", T.StringType()),
    ]
)

SCHEMAS = {
    "change_messages": CHANGE_MESSAGES,
    "record_messages": RECORD_MESSAGES,
    "table_fields": TABLE_FIELDS,
    "archive_lines": ARCHIVE_LINES,
    "loaded_records": LOADED_RECORDS,
}


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    """Type equality that ignores nullability and field-name case of the file."""
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        found_fields = {f.name: f.dataType for f in found.fields}
        return all(f.name in found_fields and _same_type(f.dataType, found_fields[f.name]) for f in declared.fields)
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(declared.elementType, found.elementType)
    if isinstance(declared, T.MapType) and isinstance(found, T.MapType):
        return _same_type(declared.keyType, found.keyType) and _same_type(declared.valueType, found.valueType)
    return declared == found


def check_schema(spark: SparkSession, path: str, declared: T.StructType, columns: list[str] | None = None) -> None:
    """Fail if the files at ``path`` lack a declared column or store it as another type.

    Reads only file footers (Parquet metadata), not data.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wanted = [f for f in declared.fields if columns is None or f.name in columns]
    bad = [
        f"{f.name}: declared {f.dataType.simpleString()}, found "
        + (found[f.name].simpleString() if f.name in found else "nothing")
        for f in wanted
        if f.name not in found or not _same_type(f.dataType, found[f.name])
    ]
    if bad:
        raise ValueError(f"schema of {path} does not match the declaration: " + "; ".join(bad))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder of files (any Hadoop file system)."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
    except Exception:
        # Without JVM access, treat the path as a folder of files.
        return False


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    streaming: bool = False,
    columns: list[str] | None = None,
    verify: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one landed table with its declared schema.

    ``columns`` narrows the declared schema, so the Parquet scan reads only those
    columns. ``verify`` checks the file footers against the declaration first.
    ``streaming`` returns a file-source stream over the same folder.
    """
    prepare(spark)
    declared = SCHEMAS[name]
    if columns is not None:
        declared = T.StructType([f for f in declared.fields if f.name in columns])
    path = table_path(tables_dir, name)
    if verify:
        check_schema(spark, path, declared)
    if streaming:
        reader = spark.readStream.schema(declared)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if is_file(spark, path):
            # A file stream watches a folder: watch the table's folder for this file name.
            return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])
        return reader.parquet(path)
    return spread(spark.read.schema(declared).parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A single large Parquet row group is read by one task; payload decoding is
    CPU-heavy, so a small input is redistributed round-robin before it. Large
    inputs already scan in many partitions and are left alone (no shuffle).
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df


def read_messages(
    spark: SparkSession,
    tables_dir: str,
    name: str = "change_messages",
    streaming: bool = False,
    with_attributes: bool = True,
    verify: bool = True,
) -> DataFrame:
    """Landed broker messages as envelopes.

    Envelope columns: ``message_id``, ``publish_time``, ``received_at``, ``data``
    and, with ``with_attributes``, the ``attributes`` map. Redeliveries are kept:
    deduplication is a separate, explicit step.
    """
    cols = ["message_id", "publish_time", "received_at", "data"] + (["attributes"] if with_attributes else [])
    return read_table(spark, tables_dir, name, streaming=streaming, columns=cols, verify=verify)
