"""Skew-safe ordering inside groups: sequence numbers and exact order statistics.

A plain ``row_number() over (partition by key order by ...)`` sends every row
of a key to one task. When one key holds a large share of all rows (a hot chat,
a busy window), that task holds it all. These operators cut each group into
sub-buckets (for example one minute of publish time), number rows inside the
sub-buckets in parallel, and add per-bucket offsets computed on a small table of
bucket counts (one row per group and bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within(
    df: DataFrame,
    group: list[str],
    order: list[str],
    bucket: Column,
    carry: list[str] | None = None,
    seq: str = "seq",
) -> DataFrame:
    """Add ``seq`` (1-based position within ``group`` by ``order``) and ``prev_<c>`` for ``carry``.

    ``bucket`` must be monotone in ``order`` within a group (for example the
    minute of the first order column), so sorting by bucket then order is the
    same as sorting by order.
    """
    carry = carry or []
    sub = group + ["_bucket"]
    rows = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*sub).orderBy(*order)
    rows = rows.withColumn("_rn", F.row_number().over(local))
    for c in carry:
        rows = rows.withColumn(f"_prev_local_{c}", F.lag(c).over(local))

    stats = rows.groupBy(*sub).agg(
        F.count(F.lit(1)).alias("_n"),
        *([F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")] if carry else []),
    )
    across = Window.partitionBy(*group).orderBy("_bucket")
    stats = stats.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if carry:
        stats = stats.withColumn("_prev_bucket_last", F.lag("_last").over(across))
    stats = stats.drop("_n", *(["_last"] if carry else []))

    joined = rows.join(stats, on=[rows[c].eqNullSafe(stats[c]) for c in sub], how="inner").drop(*[stats[c] for c in sub])
    out = joined.withColumn(seq, (F.col("_offset") + F.col("_rn")).cast("long"))
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_rn") == 1, F.col(f"_prev_bucket_last.{c}")).otherwise(F.col(f"_prev_local_{c}")),
        )
    return out.drop("_bucket", "_rn", "_offset", *(["_prev_bucket_last"] if carry else []), *[f"_prev_local_{c}" for c in carry])


def values_at_ranks(
    df: DataFrame,
    group: list[str],
    value: str,
    targets: DataFrame,
    bucket_width: float,
) -> DataFrame:
    """Exact order statistics: the ``value`` at 1-based rank ``rank`` of each target row.

    ``targets`` has the ``group`` columns, ``name`` and ``rank``. Values are first
    counted in buckets of ``bucket_width``; prefix sums over that small histogram
    locate the bucket holding each target rank, and only the rows of those
    buckets are sorted, each bucket in its own task.
    """
    rows = df.select(*group, value).withColumn("_b", F.floor(F.col(value) / F.lit(bucket_width)))
    hist = rows.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("_b")
    hist = hist.withColumn("_upto", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_before", F.col("_upto") - F.col("_n")
    )
    located = targets.join(hist, on=group, how="inner").where(
        (F.col("rank") > F.col("_before")) & (F.col("rank") <= F.col("_upto"))
    ).select(*group, "name", "_b", (F.col("rank") - F.col("_before")).alias("_local_rank"))
    needed = located.select(*group, "_b").distinct()
    in_buckets = rows.join(needed, on=group + ["_b"], how="left_semi")
    ranked = in_buckets.withColumn("_local_rank", F.row_number().over(Window.partitionBy(*group, "_b").orderBy(value)))
    return located.join(ranked, on=group + ["_b", "_local_rank"], how="inner").select(*group, "name", value)
