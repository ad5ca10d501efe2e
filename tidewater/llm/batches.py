"""How whole texts travel to Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Bytes of rows sent to a Python worker at once; a longer row goes alone.
BATCH_BYTES = 4 << 20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to send rows to Python in batches bounded by their bytes.

    Spark's own bound is a number of rows, which may hold any amount of text.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs
