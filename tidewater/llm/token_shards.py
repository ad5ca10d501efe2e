"""Whole documents as token shards: one wavelet matrix for each run of documents.

``write`` encodes each text, ends it with an end id and stores the ids in ascending order
of ``doc_id``. The files are Parquet with one row for each shard:

* ``part, before``: the writing task, and the ids of its earlier shards; shards in this order
  hold the documents in order;
* ``doc_ids``, ``lengths``: the shard's documents and their ids, the end id included;
* ``n_tokens``: ids of the shard;
* ``matrix``: their wavelet matrix (see ``wavelet``).

A document always lies in one shard. Null texts count as empty, so they hold the end id
only; rows that repeat a ``doc_id`` are kept and follow each other; other columns are left
out; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import wavelet
from tidewater.llm.tokens import encoder

SHARD_TYPE = "part int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, matrix binary"


def write(docs: DataFrame, path: str, vocabulary: str, end_id: int, shard_tokens: int = 1 << 20) -> None:
    """Write the token shards of ``docs`` (doc_id, text). A shard closes at ``shard_tokens`` ids."""

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(vocabulary).encode, np.array([end_id], "<u2").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        names, found, size = [], [], 0

        def shard() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(found), "<u2")
            row = (part, before, len(ids), names, [len(x) // 2 for x in found], wavelet.encode(ids))
            return pd.DataFrame([row], columns=["part", "before", "n_tokens", "doc_ids", "lengths", "matrix"])

        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"], strict=True):
                names.append(None if pd.isna(name) else int(name))
                found.append(encode(text) + end)
                size += len(found[-1]) // 2
                if size >= shard_tokens:
                    yield shard()
                    before, names, found, size = before + size, [], [], 0
        if names:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(shards, SHARD_TYPE).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens, tokens.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, doc_ids, lengths, matrix in zip(*batch.columns, strict=True):
                ids = wavelet.WaveletMatrix(matrix.as_py()).tokens()
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                for at in range(0, len(ends), 1024):
                    stops, sizes = ends[at : at + 1024], lengths[at : at + 1024]
                    tokens = [ids[stop - size : stop].astype("<u4").tobytes() for stop, size in zip(stops, sizes, strict=True)]
                    columns = [pa.repeat(part, len(sizes)), doc_ids.values[at : at + 1024], pa.array(before.as_py() + stops - sizes), pa.array(sizes)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(tokens, pa.binary())], ["part", "doc_id", "inner", "n_tokens", "tokens"])

    shards = spark.read.parquet(path)
    # One row for each task that wrote: few enough for an unpartitioned window and a broadcast.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("part_start"))
    found = shards.select("part", "before", "doc_ids", "lengths", "matrix").mapInArrow(
        documents, "part int, doc_id long, inner long, n_tokens long, tokens binary"
    )
    start = (F.col("part_start") + F.col("inner")).alias("start")
    return found.join(F.broadcast(parts), "part").select("doc_id", start, "n_tokens", "tokens")
