"""Queries over the archive of compacted windows and the table loaded from it.

The archive holds one gzip JSON-lines file per window and writer attempt under
``raw/dt=<date>/<label>-<writer>-<attempt>.json.gz``. Torn lines, windows written
twice and loads appended twice are repaired here from the archive, which is
the source of truth for what each window held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators import windows as W
from tidewater.session import stored
from tidewater.sources import read_table

# <label>-<writer>-<attempt>.json.gz at the end of an archive file path
FILE_NAME = r"([^/]+)-(\d+)-(\d+)\.json\.gz$"


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_lines")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse archive lines; add ``window``, ``writer``, ``Id``, ``publish_time``, ``Status`` and ``reason``.

    reason is the first failing check: bad_json (not one strict JSON value),
    not_object, no_id (no string Id), bad_time (publish_time missing or not
    yyyy-MM-dd HH:mm:ss.ffffff naming a real instant); NULL for usable lines.
    """
    value = J.parse_strict("line")
    stamp = J.string_field("_v", "publish_time")
    parsed = (
        lines.withColumn("_v", value)
        .withColumn("window", F.regexp_extract("file_path", FILE_NAME, 1))
        .withColumn("writer", F.regexp_extract("file_path", FILE_NAME, 2).cast("int"))
        .withColumn("_kind", J.kind("_v"))
        .withColumn("Id", F.when(F.col("_kind") == "object", J.string_field("_v", "Id")))
        .withColumn("publish_time", F.when(F.col("_kind") == "object", J.stamp_to_timestamp(stamp)))
        .withColumn("Status", F.when(F.col("_kind") == "object", J.string_field("_v", "Status")))
    )
    reason = (
        F.when(F.col("_v").isNull(), F.lit("bad_json"))
        .when(F.col("_kind") != "object", F.lit("not_object"))
        .when(F.col("Id").isNull(), F.lit("no_id"))
        .when(F.col("publish_time").isNull(), F.lit("bad_time"))
    )
    return parsed.withColumn("reason", reason).drop("_kind")


def usable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_lines(archive_lines(spark, tables_dir)).where(F.col("reason").isNull())


def archive_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the archive lines that cannot be replayed, with their text and the first failing check."""
    bad = classify_lines(archive_lines(spark, tables_dir)).where(F.col("reason").isNotNull())
    return stored(bad.select("file_path", "line_no", "dt", "reason", "line"), "archive-quarantine").drop("line")


def archive_backfill_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the archived week's transcript rows as a table by date: per window and Id, the latest usable line.

    Lines of a window written twice tie on publish_time and fall back to the
    greatest file path and line number, so the result does not double count.
    """
    lines = usable_lines(spark, tables_dir)
    out = W.latest_per_key(
        lines,
        ["window", "Id"],
        ["dt", "publish_time", "Status"],
        order=("publish_time", "file_path", "line_no"),
    )
    return stored(out.select("dt", "window", "Id", "publish_time", "Status"), "archive-backfill", ("dt",))


def archive_range_read(spark: SparkSession, tables_dir: str, start: str = "2026-02-24", end: str = "2026-02-25") -> DataFrame:
    """Archived records of a date range: strict JSON object lines, with Id, Status and time.

    The ``dt`` filter is pushed to the scan (Parquet statistics here; folder
    pruning for an archive written by :mod:`tidewater.sinks.archive`).
    """
    lines = archive_lines(spark, tables_dir).where(F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    parsed = classify_lines(lines).where(F.col("_v").isNotNull() & (J.kind("_v") == "object"))
    return parsed.select("file_path", "line_no", "dt", "Id", "Status", "publish_time")


def archive_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows one writer archived more than once: the files, their lines, and if they match.

    Files match when they hold the same multiset of line texts: per file, the
    count of lines and an order-independent sum of 64-bit line hashes, with the
    per-text counts compared exactly on the (small) set of duplicated windows.
    """
    lines = archive_lines(spark, tables_dir).withColumn("window", F.regexp_extract("file_path", FILE_NAME, 1)).withColumn(
        "writer", F.regexp_extract("file_path", FILE_NAME, 2).cast("int")
    )
    files = lines.groupBy("window", "writer", "file_path").agg(F.count(F.lit(1)).alias("n"))
    dup = files.groupBy("window", "writer").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sort_array(F.collect_list("file_path")).alias("files"),
        F.sum("n").alias("lines"),
    ).where(F.col("n_files") > 1)
    # Exact multiset equality: every (text, count-in-file) appears in all files of the group.
    in_dup = lines.join(dup.select("window", "writer", "n_files"), on=["window", "writer"], how="inner")
    per_text = in_dup.groupBy("window", "writer", "n_files", "line", "file_path").agg(F.count(F.lit(1)).alias("c"))
    text_files = per_text.groupBy("window", "writer", "n_files", "line", "c").agg(F.count(F.lit(1)).alias("files_with"))
    mismatched = text_files.where(F.col("files_with") != F.col("n_files")).select("window", "writer").distinct()
    out = dup.join(mismatched.withColumn("_bad", F.lit(True)), on=["window", "writer"], how="left")
    return out.select("window", "writer", "files", "lines", F.col("_bad").isNull().alias("identical"))


def loaded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loaded_records")


def dedupe_loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads appended twice: their rows and the surplus copies they left.

    Rows of one load with the same Id are whole copies (a retried append), so the
    distinct rows of a load are its distinct Ids; no wide row comparison is needed.
    """
    rows = loaded_records(spark, tables_dir).select("load_id", "window", "Id")
    per_load = rows.groupBy("load_id").agg(
        F.first("window").alias("window"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Id").alias("_distinct"),
    )
    return per_load.select("load_id", "window", "rows", (F.col("rows") - F.col("_distinct")).alias("surplus")).where(
        F.col("surplus") > 0
    )


def archive_table_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: archived Ids against loaded rows; state missing, duplicated, partial, extra or ok."""
    arch = usable_lines(spark, tables_dir).select("window", "Id").distinct()
    table = loaded_records(spark, tables_dir).select("window", "Id", "load_id")
    table_ids = table.select("window", "Id").distinct()

    arch_stats = arch.groupBy("window").agg(F.count(F.lit(1)).alias("archive_ids"))
    table_stats = table.groupBy("window").agg(
        F.count(F.lit(1)).alias("table_rows"),
        F.count_distinct("Id").alias("table_ids"),
        F.count_distinct("load_id", "Id").alias("_distinct_rows"),
    )
    missing = arch.join(table_ids, on=["window", "Id"], how="left_anti").groupBy("window").agg(
        F.count(F.lit(1)).alias("missing_ids")
    )
    extra = table_ids.join(arch, on=["window", "Id"], how="left_anti").groupBy("window").agg(
        F.count(F.lit(1)).alias("_extra")
    )
    out = (
        arch_stats.join(table_stats, on="window", how="full")
        .join(missing, on="window", how="left")
        .join(extra, on="window", how="left")
        .fillna(0, subset=["archive_ids", "table_rows", "table_ids", "_distinct_rows", "missing_ids", "_extra"])
    )
    out = out.withColumn("repeated_rows", F.col("table_rows") - F.col("_distinct_rows"))
    state = (
        F.when(F.col("table_rows") == 0, F.lit("missing"))
        .when(F.col("repeated_rows") > 0, F.lit("duplicated"))
        .when(F.col("missing_ids") > 0, F.lit("partial"))
        .when(F.col("_extra") > 0, F.lit("extra"))
        .otherwise(F.lit("ok"))
    )
    return out.select("window", "archive_ids", "table_rows", "table_ids", "missing_ids", "repeated_rows", state.alias("state"))


def reload_missing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired table: one copy of each loaded row, plus archived chats no load delivered."""
    table = loaded_records(spark, tables_dir).select("window", "Id", "load_id", "publish_time")
    kept = table.dropDuplicates(["load_id", "Id"]).select("window", "Id", "publish_time", F.lit("table").alias("source"))
    winners = archive_backfill_load(spark, tables_dir)
    added = winners.join(table.select("window", "Id").distinct(), on=["window", "Id"], how="left_anti").select(
        "window", "Id", "publish_time", F.lit("archive").alias("source")
    )
    return kept.unionByName(added)


# Reference SQL (DuckDB, tables as views under their names) for dedupe_loaded_rows.
# Rows of one load with the same Id are copies, so distinct rows are distinct Ids.
DEDUPE_LOADED_ROWS_SQL = """
SELECT load_id, any_value("window") AS "window", count(*)::BIGINT AS "rows",
       (count(*) - count(DISTINCT Id))::BIGINT AS surplus
FROM loaded_records GROUP BY load_id HAVING count(*) > count(DISTINCT Id)
"""
