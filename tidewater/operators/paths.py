"""Walk every value at every path of JSON records, at any depth, on Spark.

The walk is a chain of ``explode`` steps over VARIANT values: each step opens
the objects and arrays found by the previous one. A step emits the opened value
again (closed, its VARIANT dropped) plus its children, so the chain never
re-reads its input and needs no loop of actions. The number of steps is the
deepest nesting in the data, measured first by one aggregate over the records
(see :func:`max_depth`); a final guard fails the job if any value remained
unopened, so the walk is exact or loud, never silently truncated.

Each observation is ``path`` (keys from the record root; array elements keep
their array's path), ``repeated`` (the value is an array element), ``kind``
(see :func:`tidewater.functions.json.value_kind`), ``depth`` and, for arrays,
``elem_kinds`` (the distinct kinds of its elements).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J

OPENABLE = ("RECORD", "ARRAY")


def _depth_of_text(text: Column) -> Column:
    """Deepest nesting of objects and arrays in a JSON text (0 for scalars)."""
    no_strings = F.regexp_replace(text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    brackets = F.regexp_replace(no_strings, r"[^\[\]{}]", "")
    def step(acc: Column, c: Column) -> Column:
        d = acc["d"] + F.when(c.isin("[", "{"), 1).otherwise(-1)
        return F.struct(d.alias("d"), F.greatest(acc["m"], d).alias("m"))

    return F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("m")),
        step,
        lambda acc: acc["m"],
    )


def max_depth(records: DataFrame, record: str = "record") -> int:
    """Deepest nesting among ``records`` (an object of scalars has depth 1)."""
    row = records.select(F.max(_depth_of_text(F.to_json(F.col(record)))).alias("d")).first()
    return int(row["d"] or 0)


def max_text_depth(texts: DataFrame, text: str) -> int:
    """Deepest nesting among JSON texts, read from the raw text (no re-serialisation).

    For payloads that wrap records in an array, the records' depth is one less;
    walking one level more than needed only costs an idle step.
    """
    row = texts.select(F.max(_depth_of_text(F.col(text))).alias("d")).first()
    return int(row["d"] or 0)


def _observation(path: Column, repeated: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), repeated.alias("repeated"), value.alias("value"))



def walk(
    records: DataFrame,
    record: str = "record",
    keep: list[str] | None = None,
    depth: int | None = None,
    keep_values: bool = False,
    keys: list[str] | None = None,
) -> DataFrame:
    """Observations of every value at every path of each record object.

    ``keep`` columns of the record rows are carried along. With ``keep_values``
    each observation keeps its VARIANT ``value`` (for checks on scalars);
    otherwise a value is dropped once it is classified and opened. With ``keys``, only
    the values under these top-level keys are walked.
    """
    keep = keep or []
    if depth is None:
        depth = max_depth(records, record)
    entries = F.map_entries(J.as_object(record))
    if keys is not None:
        entries = F.filter(entries, lambda e: e["key"].isin(keys))
    top = F.transform(entries, lambda e: _observation(F.array(e["key"]), F.lit(False), e["value"]))
    obs = records.select(*keep, F.explode(top).alias("o")).select(*keep, "o.*")
    obs = _classify(obs.withColumn("depth", F.lit(1)), F.lit(True))
    for level in range(2, depth + 1):
        obs = _open(obs, keep, level, keep_values)
    # Every value must have been opened: fail loudly rather than drop deeper paths.
    guard = F.when(F.col("_open"), F.raise_error(F.lit("JSON nesting deeper than the measured depth")).cast("array<string>"))
    obs = obs.withColumn("path", F.coalesce(guard, F.col("path")))
    cols = [*keep, "path", "repeated", "kind", "depth", "elem_kinds"] + (["value"] if keep_values else [])
    return obs.select(*cols)


def _element_kinds(value: Column) -> Column:
    return F.array_sort(F.array_distinct(F.transform(J.as_array(value), lambda x: J.value_kind(x))))


def _classify(obs: DataFrame, fresh: Column) -> DataFrame:
    """Set ``kind``, ``elem_kinds`` and ``_open`` on rows where ``fresh`` holds."""
    kind = J.value_kind("value")
    if "kind" in obs.columns:
        kind = F.when(fresh, kind).otherwise(F.col("kind"))
    obs = obs.withColumn("kind", kind)
    elem = F.when(fresh & (F.col("kind") == "ARRAY"), _element_kinds(F.col("value")))
    if "elem_kinds" in obs.columns:
        elem = F.when(fresh, elem).otherwise(F.col("elem_kinds"))
    return obs.withColumn("elem_kinds", elem).withColumn("_open", fresh & F.col("kind").isin(*OPENABLE))


def _open(obs: DataFrame, keep: list[str], level: int, keep_values: bool) -> DataFrame:
    """One step: open the values still open; every row is emitted again, closed."""
    self_row = F.struct(
        F.col("path").alias("path"),
        F.col("repeated").alias("repeated"),
        (F.col("value") if keep_values else F.lit(None).cast("variant")).alias("value"),
        F.col("kind").alias("kind"),
        F.col("depth").alias("depth"),
        F.col("elem_kinds").alias("elem_kinds"),
        F.lit(False).alias("_fresh"),
    )

    def child(path: Column, repeated: Column, value: Column) -> Column:
        return F.struct(
            path.alias("path"),
            repeated.alias("repeated"),
            value.alias("value"),
            F.lit(None).cast("string").alias("kind"),
            F.lit(level).alias("depth"),
            F.lit(None).cast("array<string>").alias("elem_kinds"),
            F.lit(True).alias("_fresh"),
        )

    from_object = F.transform(
        F.map_entries(J.as_object("value")),
        lambda e: child(F.concat(F.col("path"), F.array(e["key"])), F.lit(False), e["value"]),
    )
    from_array = F.transform(J.as_array("value"), lambda x: child(F.col("path"), F.lit(True), x))
    # Each list of children stands here once, as a generator evaluates every mention.
    rows = (
        F.when(F.col("_open") & (F.col("kind") == "RECORD"), F.concat(F.array(self_row), from_object))
        .when(F.col("_open") & (F.col("kind") == "ARRAY"), F.concat(F.array(self_row), from_array))
        .otherwise(F.array(self_row))
    )
    out = obs.select(*keep, F.explode(rows).alias("o")).select(*keep, "o.*")
    return _classify(out, F.col("_fresh")).drop("_fresh")
