"""Schema profiling, inference, merging and conflict detection as Spark aggregations.

Input is the observation stream of :func:`tidewater.operators.paths.walk`. The
profile (one row per path, repeated flag and kind) is the only thing that is
aggregated further, and it is bounded by the number of distinct paths, not by
the data. Inference, merging and conflict rules are column expressions over
that profile; nothing is collected to the driver.

Kind rules. Null yields to anything; INTEGER with FLOAT gives FLOAT; several
string kinds (STRING, DATE, TIMESTAMP) give STRING; RECORDs merge by key. Any
other mix, arrays of arrays, arrays mixing kinds that do not combine, a path
holding both arrays and single values, and keys that differ only by case at one
level are conflicts: the most frequent kind wins (ties: smaller name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kinds that carry a value (everything but null, [] and {}), in name order.
REAL_KINDS = ("BOOLEAN", "DATE", "FLOAT", "INTEGER", "RECORD", "STRING", "TIMESTAMP")
NUMBER_KINDS = ("INTEGER", "FLOAT")
STRING_KINDS = ("STRING", "DATE", "TIMESTAMP")
ARRAY_KINDS = ("ARRAY", "EMPTY_ARRAY")


def tally(obs: DataFrame, since: str) -> DataFrame:
    """The different observations: each once, with how often it occurs (``n``) and the least value of column ``since``.

    The inference functions give the same for a tally as for all its observations, so several
    of them cost one walk over the records.
    """
    return obs.groupBy("path", "repeated", "kind", "elem_kinds").agg(F.count(F.lit(1)).alias("n"), F.min(since).alias(since))


def profile(obs: DataFrame) -> DataFrame:
    """``path, repeated, kind, n``: how often each kind of value occurs at each path."""
    return obs.groupBy("path", "repeated", "kind").agg(F.count(F.lit(1)).alias("n"))


def mergeable(kinds: Column) -> Column:
    """True when a set of real kinds shares one column type."""
    return (
        (F.size(kinds) <= 1)
        | F.forall(kinds, lambda k: k.isin(*NUMBER_KINDS))
        | F.forall(kinds, lambda k: k.isin(*STRING_KINDS))
    )


def merged_type(kinds: Column) -> Column:
    """The column type of a mergeable set of real kinds."""
    return (
        F.when(F.size(kinds) == 1, kinds[0])
        .when(F.forall(kinds, lambda k: k.isin(*NUMBER_KINDS)), F.lit("FLOAT"))
        .when(F.forall(kinds, lambda k: k.isin(*STRING_KINDS)), F.lit("STRING"))
    )


def fits(kind: Column, column_type: Column) -> Column:
    """A value kind fits a column type: equal, INTEGER into FLOAT, DATE into TIMESTAMP, any string into STRING."""
    return (
        (kind == column_type)
        | ((kind == "INTEGER") & (column_type == "FLOAT"))
        | ((kind == "DATE") & (column_type == "TIMESTAMP"))
        | (kind.isin(*STRING_KINDS) & (column_type == "STRING"))
        | ((kind == "EMPTY_RECORD") & (column_type == "RECORD"))
    )


def takes(kind: Column, column_type: Column) -> Column:
    """A column of the table can take a kind: equal, INTEGER into FLOAT or DATE into TIMESTAMP."""
    return (
        (kind == column_type)
        | ((kind == "INTEGER") & (column_type == "FLOAT"))
        | ((kind == "DATE") & (column_type == "TIMESTAMP"))
    )


def value_facts(obs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per observation: the real kind it contributes and the array facts of array values."""
    by = by or []
    real = F.when(F.col("kind").isin(*REAL_KINDS), F.col("kind"))
    elem_real = F.filter(F.coalesce(F.col("elem_kinds"), F.array().cast("array<string>")), lambda k: k.isin(*REAL_KINDS))
    is_array = ~F.col("repeated") & F.col("kind").isin(*ARRAY_KINDS)
    return obs.select(
        *by,
        "path",
        "repeated",
        "kind",
        (F.col("n") if "n" in obs.columns else F.lit(1)).cast("long").alias("n"),
        real.alias("real_kind"),
        (~F.col("repeated") & F.col("kind").isin(*REAL_KINDS)).alias("single"),
        is_array.alias("array_value"),
        (is_array & F.exists(F.coalesce(F.col("elem_kinds"), F.array().cast("array<string>")), lambda k: k.isin(*ARRAY_KINDS))).alias("array_of_arrays"),
        (is_array & ~mergeable(elem_real)).alias("mixed_array"),
    )


def path_stats(obs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per path: kind counts and the facts the inference rules need (small: one row per path).

    ``obs`` are observations, or a :func:`tally` of them.

    ``by`` adds grouping columns carried by the observations (for example the
    destination table), so several schemas are inferred in one pass.
    """
    by = by or []
    facts = value_facts(obs, by)

    def total(where: Column) -> Column:
        return F.sum(F.when(where, F.col("n")).otherwise(F.lit(0)))

    per_kind = facts.groupBy(*by, "path", "real_kind").agg(
        F.sum("n").alias("n"),
        total(F.col("single")).alias("singles"),
        total(F.col("array_value")).alias("arrays"),
        total(F.col("array_of_arrays")).alias("aoa"),
        total(F.col("mixed_array")).alias("mixed"),
        total(~F.col("repeated") & (F.col("kind") == "EMPTY_ARRAY")).alias("empty_arrays"),
        total(~F.col("repeated") & (F.col("kind") == "EMPTY_RECORD")).alias("empty_records"),
        total(~F.col("repeated") & (F.col("kind") == "NULL")).alias("nulls"),
    )
    counts = F.filter(
        F.collect_list(F.struct(F.col("real_kind").alias("kind"), F.col("n").alias("n"))), lambda x: x["kind"].isNotNull()
    )
    return per_kind.groupBy(*by, "path").agg(
        F.array_sort(F.transform(counts, lambda x: x["kind"])).alias("kinds"),
        counts.alias("kind_counts"),
        F.sum("singles").alias("singles"),
        F.sum("arrays").alias("arrays"),
        F.sum("aoa").alias("aoa"),
        F.sum("mixed").alias("mixed"),
        F.sum("empty_arrays").alias("empty_arrays"),
        F.sum("empty_records").alias("empty_records"),
        F.sum("nulls").alias("nulls"),
    )


def most_frequent(kind_counts: Column) -> Column:
    """The kind with the greatest count; ties go to the smaller name."""
    ranked = F.array_sort(F.transform(kind_counts, lambda x: F.struct((-x["n"]).alias("neg"), x["kind"].alias("kind"))))
    return ranked[0]["kind"]


def case_collisions(paths: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Paths whose last key differs only by case from a sibling key: ``path``, ``case_conflict``."""
    by = by or []
    keyed = paths.select(
        *by,
        "path",
        F.slice("path", 1, F.size("path") - 1).alias("_parent"),
        F.lower(F.element_at("path", -1)).alias("_folded"),
    )
    w = Window.partitionBy(*by, "_parent", "_folded")
    return keyed.select(*by, "path", (F.size(F.collect_set(F.element_at("path", -1)).over(w)) > 1).alias("case_conflict"))


def infer(obs: DataFrame, keep_nulls: bool = False, by: list[str] | None = None, collide_with: DataFrame | None = None) -> DataFrame:
    """Inferred fields: ``path, field_type, mode, conflict`` plus the internal ``kinds``.

    Paths seen only with null, [] or {} are left out, unless ``keep_nulls``:
    then null-only paths are STRING NULLABLE, and paths with [] (and nulls) are
    STRING REPEATED placeholders. Paths seen only with {} stay out.
    ``collide_with`` holds further paths (for example a table's columns) that a
    key may not equal up to case.
    """
    by = by or []
    stats = path_stats(obs, by)
    names = stats.select(*by, "path")
    if collide_with is not None:
        names = names.unionByName(collide_with.select(*by, "path")).distinct()
    stats = stats.join(case_collisions(names, by), on=[*by, "path"], how="left")
    kinds = F.col("kinds")
    real = F.size(kinds) > 0
    conflict = (
        ~mergeable(kinds)
        | ((F.col("singles") > 0) & (F.col("arrays") > 0))
        | (F.col("aoa") > 0)
        | (F.col("mixed") > 0)
        | F.coalesce(F.col("case_conflict"), F.lit(False))
    )
    field_type = F.when(conflict, most_frequent(F.col("kind_counts"))).otherwise(merged_type(kinds))
    mode = F.when((F.col("arrays") > 0) & (F.col("arrays") >= F.col("singles")), F.lit("REPEATED")).otherwise(F.lit("NULLABLE"))
    inferred = stats.where(real).select(
        *by, "path", field_type.alias("field_type"), mode.alias("mode"), conflict.alias("conflict"), "kinds"
    )
    if not keep_nulls:
        return inferred
    placeholder = stats.where(~real & (F.col("empty_records") == 0)).select(
        *by,
        "path",
        F.lit("STRING").alias("field_type"),
        F.when(F.col("arrays") > 0, F.lit("REPEATED")).otherwise(F.lit("NULLABLE")).alias("mode"),
        F.lit(False).alias("conflict"),
        F.array().cast("array<string>").alias("kinds"),
    )
    return inferred.unionByName(placeholder)


def table_schema(fields: DataFrame, table: str) -> DataFrame:
    """One table's fields from a field list: ``path, field_type, mode, position``."""
    return fields.where(F.col("table_name") == table).select("path", "field_type", "mode", "position")


def merge(inferred: DataFrame, table: DataFrame) -> DataFrame:
    """Merge inferred fields into a table schema: ``path, table_type, batch_type, status, position``.

    kept: only in the table, or in both with a batch type the column takes (equal,
    INTEGER into FLOAT, DATE into TIMESTAMP). added: only in the batch, unless its
    kinds conflict, its key differs only by case from a table field beside it, or
    its parent is in conflict or no RECORD. conflict: otherwise. A table column keeps
    its type; added top-level fields follow the table's last position in name order.
    """
    t = table.select("path", F.col("field_type").alias("table_type"), F.col("position").alias("t_position"))
    b = inferred.select("path", F.col("field_type").alias("batch_type"), F.col("conflict").alias("b_conflict"))
    both = t.join(b, on="path", how="full").withColumn("above", F.slice("path", 1, F.size("path") - 1))
    beside = table.select(F.slice("path", 1, F.size("path") - 1).alias("above"), F.lower(F.element_at("path", -1)).alias("_folded"))
    both = both.withColumn("_folded", F.lower(F.element_at("path", -1)))
    both = both.join(beside.distinct().withColumn("_beside", F.lit(True)), on=["above", "_folded"], how="left")
    new = F.col("table_type").isNull()
    own = F.when(new, F.col("b_conflict") | F.coalesce("_beside", F.lit(False))).otherwise(
        F.coalesce(~takes(F.col("batch_type"), F.col("table_type")), F.lit(False))
    )
    # Only fields without a column depend on the fields above them, up to the next one with a column.
    facts = both.select("*", own.alias("_own"), (own | (F.coalesce("table_type", "batch_type") != "RECORD")).alias("_closed"))
    above = facts.where(new).select("path", F.posexplode(F.transform(F.sequence(F.lit(1), F.size("path")), lambda n: F.slice(F.col("path"), 1, n))).alias("n", "_p"))
    above = above.where(F.size("_p") < F.size("path")).join(facts.select(F.col("path").alias("_p"), "_closed", new.alias("_new")), "_p")
    steps = F.collect_list(F.struct("n", "_closed", "_new"))
    nearest = F.array_max(F.transform(F.filter(steps, lambda x: ~x["_new"]), lambda x: x["n"]))
    closed = above.groupBy("path").agg(
        F.exists(steps, lambda x: x["_closed"] & (x["n"] >= F.coalesce(nearest, F.lit(0)))).alias("_under_closed")
    )
    conflict = F.col("_own") | F.coalesce("_under_closed", F.lit(False))
    status = F.when(conflict, F.lit("conflict")).when(new, F.lit("added")).otherwise(F.lit("kept"))
    merged = facts.join(closed, on="path", how="left").withColumn("status", status)
    last = table.select(F.max("position")).scalar()
    added_top = F.when((F.col("status") == "added") & (F.size("path") == 1), F.col("path")[0])
    order = Window.partitionBy((F.col("status") == "added") & (F.size("path") == 1)).orderBy(F.col("path")[0])
    rank = F.row_number().over(order)
    position = F.when(F.col("t_position").isNotNull(), F.col("t_position")).when(added_top.isNotNull(), last + rank)
    return merged.select("path", "table_type", "batch_type", "status", position.cast("int").alias("position"))


def conflicts(obs: DataFrame, table: DataFrame) -> DataFrame:
    """Paths whose observed kinds cannot share one column: ``path, kinds, chosen, disagreeing``.

    kinds lists the distinct non-null kinds seen (element kinds for arrays) with
    ARRAY_OF_ARRAYS and MIXED_ARRAY markers. chosen is the table's type when the
    path is a table column, else the most frequent kind. disagreeing counts the
    values (an array counts once) that do not fit chosen.
    """
    stats = path_stats(obs)
    t = table.select("path", F.col("field_type").alias("table_type"))
    marker = F.array_compact(
        F.array(F.when(F.col("aoa") > 0, F.lit("ARRAY_OF_ARRAYS")), F.when(F.col("mixed") > 0, F.lit("MIXED_ARRAY")))
    )
    stats = stats.join(t, on="path", how="left").withColumn("all_kinds", F.array_sort(F.array_union("kinds", marker)))
    in_table_bad = F.col("table_type").isNotNull() & ~F.forall("kinds", lambda k: takes(k, F.col("table_type")))
    kind_conflict = ~mergeable(F.col("kinds")) | (F.col("aoa") > 0) | (F.col("mixed") > 0) | ((F.col("singles") > 0) & (F.col("arrays") > 0))
    chosen = F.coalesce(F.col("table_type"), most_frequent(F.col("kind_counts")))
    flagged = stats.where(kind_conflict | in_table_bad).select("path", F.col("all_kinds").alias("kinds"), chosen.alias("chosen"))

    # Count the values that do not fit: single values by their kind, arrays by their elements.
    elem_ok = F.forall(
        F.filter(F.coalesce(F.col("elem_kinds"), F.array().cast("array<string>")), lambda k: k != "NULL"),
        lambda k: takes(k, F.col("chosen")),
    )
    values = obs.where(~F.col("repeated") & (F.col("kind") != "NULL")).join(flagged.select("path", "chosen"), on="path", how="inner")
    bad = F.when(F.col("kind").isin(*ARRAY_KINDS), ~elem_ok).otherwise(~takes(F.col("kind"), F.col("chosen")))
    counts = values.groupBy("path").agg(F.count_if(bad).alias("disagreeing"))
    return flagged.join(counts, on="path", how="left").select(
        "path", "kinds", "chosen", F.coalesce(F.col("disagreeing"), F.lit(0)).alias("disagreeing")
    )


SPARK_TYPES = {
    "STRING": "string",
    "INTEGER": "bigint",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp",
    "DATE": "date",
}


def spark_type_strings(fields: DataFrame) -> DataFrame:
    """Spark type text of every field of a field list, nested RECORDs folded bottom-up.

    ``fields`` has ``table_name, path, field_type, mode, position``. Returns the
    same rows with ``spark_type`` (lower-case simple form without spaces, e.g.
    ``array<struct<FromId:string,ToId:string,At:timestamp>>``). The fold runs one
    small aggregate per nesting level of the field list.
    """
    depth = fields.select(F.max(F.size("path"))).first()[0] or 0
    scalar = F.coalesce(*[F.when(F.col("field_type") == k, F.lit(v)) for k, v in SPARK_TYPES.items()])
    typed = fields.withColumn("_base", scalar).withColumn("_type", F.lit(None).cast("string"))
    for level in range(depth, 0, -1):
        kids = (
            typed.where(F.size("path") == level + 1)
            .select(
                F.col("table_name").alias("_t"),
                F.slice("path", 1, level).alias("_parent"),
                F.struct("position", F.concat(F.element_at("path", -1), F.lit(":"), F.col("_type")).alias("text")).alias("c"),
            )
            .groupBy("_t", "_parent")
            .agg(
                F.concat(
                    F.lit("struct<"),
                    F.array_join(F.transform(F.array_sort(F.collect_list("c")), lambda x: x["text"]), ","),
                    F.lit(">"),
                ).alias("_struct")
            )
        )
        cur = typed.where(F.size("path") == level).join(
            kids, (F.col("table_name") == F.col("_t")) & (F.col("path") == F.col("_parent")), "left"
        )
        element = F.coalesce(F.col("_struct"), F.when(F.col("field_type") == "RECORD", F.lit("struct<>")), F.col("_base"))
        cur = cur.withColumn(
            "_type", F.when(F.col("mode") == "REPEATED", F.concat(F.lit("array<"), element, F.lit(">"))).otherwise(element)
        ).drop("_struct", "_parent", "_t")
        typed = cur.unionByName(typed.where(F.size("path") != level))
    return typed.withColumnRenamed("_type", "spark_type").drop("_base")
