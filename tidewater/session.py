"""Session settings every job relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the decoding and time rules depend on.

    * Times are UTC: windows, dates and formatted stamps are UTC calendar values.
    * A JSON object with a repeated key keeps the last value, as common JSON
      readers do; Spark's VARIANT parser rejects such objects unless told otherwise.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` when set. Where it is unset, a fresh
    folder in the warehouse is set, which all nodes share too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints/{uuid.uuid4().hex[:12]}"
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    else:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"



def stored(rows: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows`` as a new dataset below the shared checkpoint root, and return what it holds."""
    path, order = scratch_path(rows.sparkSession, name), rows.columns
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*order)
