"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Each row is a leaf. The leaves of a source ascend by ``doc_id`` and form a tree whose nodes
have up to three children; the roots of the sources, in their order, form a last tree.

A tree is cut into aligned blocks of 3^8 nodes, so that many builders work on it at once,
whatever share of the rows one source holds. A builder appends each node to its log as soon
as the node is complete: children before their parent. A node's place in the log then follows
from its level and number by a formula, so proofs are read from the log without an index. The
roots of the blocks are the nodes of the next tier, which is built in the same way.

Null ids, sources and texts are values of their own, repeated rows are leaves of their own,
and an empty table gives an empty manifest. Columns other than the five of a leaf are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ARITY = 3

#: Levels above the nodes of a block; with eight, a block's log takes 0.3 MB.
LEVELS = 8

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: A block's nodes, its place among the blocks of its tree's tier, and the tier's size.
BLOCK_TYPE = "tree string, block long, total long, n_nodes int, height int, log binary, doc_ids array<long>"

#: For each level from a node to the root, the digests left and right of the path.
PATH_TYPE = "array<struct<before: binary, after: binary>>"
STEPS = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))

#: The tree over the roots of the sources; other trees' names start with a sign or are empty.
TOP = "*"


def leaf_digest(**changed: Column) -> Column:
    """A row's digest as 64 hexadecimal digits; ``changed`` replaces columns by other values."""
    values = [changed.get(x, F.col(x)).cast("string") for x in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in values)), 256)


def parent(children: Sequence[bytes]) -> bytes:
    return hashlib.sha256(b"".join(x.hex().encode() for x in children)).digest()


def append_log(nodes: Sequence[bytes], height: int) -> list[bytes]:
    """All nodes of a block up to ``height`` levels above the given ones, in the order of their completion."""
    log: list[bytes] = []
    waiting: list[list[bytes]] = [[] for _ in range(height)]

    def complete(node: bytes, level: int) -> None:
        log.append(node)
        if level < height:
            waiting[level].append(node)
            if len(waiting[level]) == ARITY:
                close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        complete(parent(run), level + 1)

    for node in nodes:
        complete(node, 0)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def log_positions(level: int, numbers: np.ndarray, n_nodes: int, height: int) -> np.ndarray:
    """Where the log of a block of ``n_nodes`` holds the nodes with these numbers on a level.

    A node ends with its last leaf. Before it lie the whole subtrees up to its level, and the
    higher nodes that ended with earlier leaves. Nodes with too few leaves come last, one a level.
    """
    last = (numbers + 1) * ARITY**level
    subtree = (ARITY ** (level + 1) - 1) // (ARITY - 1)
    places = (numbers + 1) * subtree - 1
    for above in range(level + 1, height + 1):
        places = places + (last - 1) // ARITY**above
    whole = sum(n_nodes // ARITY**x for x in range(height + 1))
    short = sum(n_nodes % ARITY**x > 0 for x in range(level))
    return np.where(last <= n_nodes, places, whole + short)


def _height(total: int, levels: int) -> int:
    """Levels above the nodes of a block: all of them, or as many as a tree of one block needs."""
    return next(x for x in range(levels + 1) if total <= ARITY**x or x == levels)


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """One row with a log for each block of ``nodes`` (tree, place, total, digest, doc_id)."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        total, height = int(rows["total"].iloc[0]), _height(int(rows["total"].iloc[0]), levels)
        log = b"".join(append_log(list(rows["digest"]), height))
        ids = [None if pd.isna(x) else int(x) for x in rows["doc_id"]]
        row = (rows["tree"].iloc[0], int(rows["place"].iloc[0]) // ARITY**levels, total, len(rows), height, log, ids)
        return pd.DataFrame([row], columns=["tree", "block", "total", "n_nodes", "height", "log", "doc_ids"])

    return nodes.groupBy("tree", F.expr(f"place div {ARITY**levels}")).applyInPandas(build, BLOCK_TYPE)


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their ``place`` in their tree and its ``total``, without gathering a tree in one task.

    The sorted rows are written once, so their numbers stay the same when a task runs again.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.schema(f"{', '.join(f'{x} {t}' for x, t in rows.dtypes)}, at long").parquet(path)
    stored = stored.withColumn("part", F.shiftright("at", 33))
    # One row for each tree in each task that wrote.
    runs = stored.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    shift = F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")
    runs = runs.select("tree", "part", shift.alias("shift"), F.sum("n").over(tree).alias("total"))
    return stored.join(runs, ["tree", "part"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "total")


def _read_blocks(spark: SparkSession, path: str, tier: int) -> DataFrame:
    return spark.read.schema(BLOCK_TYPE).parquet(f"{path}/tier={tier}")


def _build(nodes: DataFrame, path: str, levels: int) -> DataFrame:
    """Write the tiers of all trees below ``path``; returns each tree's root and number of tiers."""
    tier, size, roots = 0, ARITY**levels, None
    while True:
        _blocks(nodes, levels).write.parquet(f"{path}/tier={tier}")
        blocks = _read_blocks(nodes.sparkSession, path, tier).withColumn("digest", F.expr("substr(log, -32)"))
        found = blocks.filter(F.col("total") <= size).select("tree", "digest", F.lit(tier + 1).alias("tiers"))
        roots = found if roots is None else roots.union(found)
        rest = blocks.filter(F.col("total") > size)
        if rest.isEmpty():
            return roots
        total = F.expr(f"(total + {size - 1}) div {size}")
        nodes = rest.select("tree", F.col("block").alias("place"), total.alias("total"), "digest", F.lit(None).cast("long").alias("doc_id"))
        tier += 1


def write(docs: DataFrame, path: str, levels: int = LEVELS) -> None:
    """Write the manifest of ``docs`` (doc_id, source, lang, n_chars, text) below ``path``, in blocks of 3^levels nodes."""
    spark = docs.sparkSession
    # Sources sort with null first; the sign keeps a null apart from an empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), F.unhex(leaf_digest()).alias("digest"))
    leaves.write.parquet(f"{path}/leaves")  # sorting by range reads them twice
    leaves = spark.read.schema("tree string, doc_id long, digest binary").parquet(f"{path}/leaves")
    roots = _build(_numbered(leaves, ["doc_id", "digest"], f"{path}/order"), f"{path}/documents", levels)
    sources = roots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest", "tiers")
    _numbered(sources, ["name"], f"{path}/source_order").write.parquet(f"{path}/sources")
    sources = spark.read.schema("tree string, digest binary, place long, total long").parquet(f"{path}/sources")
    root = _build(sources.withColumn("doc_id", F.lit(None).cast("long")), f"{path}/top", levels)
    root.withColumn("levels", F.lit(levels)).write.parquet(f"{path}/root")


def _paths(blocks: DataFrame, levels: int, carried: str = "") -> DataFrame:
    """The path of each node of ``blocks``, whose own path to the root is in the column ``above``."""
    names = [x.split()[0] for x in carried.split(", ") if x]

    def steps(log: bytes, n_nodes: int, height: int, above: list[dict]) -> list[list]:
        paths = [[(x["before"], x["after"]) for x in above]]
        for level in reversed(range(height)):
            numbers = np.arange(-(-n_nodes // ARITY**level))
            nodes = [log[32 * x : 32 * x + 32] for x in log_positions(level, numbers, n_nodes, height).tolist()]
            runs = [nodes[x : x + ARITY] for x in range(0, len(nodes), ARITY)]
            paths = [
                [(b"".join(run[:at]), b"".join(run[at + 1 :])), *path]
                for run, path in zip(runs, paths, strict=True) for at in range(len(run))
            ]
        return paths

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                log, first = row["log"], row["block"] * ARITY**levels
                paths = steps(log, row["n_nodes"], row["height"], row["above"])
                leaves = log_positions(0, np.arange(row["n_nodes"]), row["n_nodes"], row["height"]).tolist()
                for at in range(0, len(paths), 1024):
                    some = range(at, min(at + 1024, len(paths)))
                    columns = [
                        pa.array([row["tree"]] * len(some)), pa.array([first + x for x in some], pa.int64()), pa.array([row["doc_ids"][x] for x in some], pa.int64()),
                        pa.array([log[32 * leaves[x] : 32 * leaves[x] + 32] for x in some], pa.binary()), pa.array(paths[at : at + 1024], STEPS),
                        *(pa.array([row[x]] * len(some), pa.binary()) for x in names),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["tree", "place", "doc_id", "leaf", "path", *names])

    kinds = f"tree string, place long, doc_id long, leaf binary, path {PATH_TYPE}" + (f", {carried}" if carried else "")
    return blocks.select("tree", "block", "n_nodes", "height", "log", "doc_ids", "above", *names).mapInArrow(extract, kinds)


def _upper_paths(spark: SparkSession, path: str, tiers: int, levels: int) -> DataFrame | None:
    """Paths inside their tree of all blocks of the lowest tier, as (tree, block, path); None where each is a whole tree."""
    upper = None
    for tier in reversed(range(1, tiers)):
        upper = _paths(_with_above(_read_blocks(spark, path, tier), upper), levels).select("tree", F.col("place").alias("block"), "path")
    return upper


def _with_above(blocks: DataFrame, upper: DataFrame | None) -> DataFrame:
    none = F.array().cast(PATH_TYPE)
    if upper is None:
        return blocks.withColumn("above", none)
    return blocks.join(upper, ["tree", "block"], "left").withColumn("above", F.coalesce("path", none)).drop("path")


def proofs(spark: SparkSession, path: str) -> DataFrame:
    """Each row's proof from a written manifest: doc_id, leaf, subroot (its source's), root and path.

    The digests are binary; ``path`` has a step for each level from the leaf to the root.
    """
    root = spark.read.schema("digest binary, tiers int, levels int").parquet(f"{path}/root").first()
    digest, top_tiers, levels = root or (None, 1, 0)
    sources = spark.read.schema("name string, digest binary, tiers int, place long").parquet(f"{path}/sources")
    top = _with_above(_read_blocks(spark, f"{path}/top", 0), _upper_paths(spark, f"{path}/top", top_tiers, levels))
    top = sources.join(_paths(top, levels).select("place", F.col("path").alias("top_path")), "place")
    top = top.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.lit(digest).cast("binary").alias("root"), "top_path")
    tiers = sources.agg(F.max("tiers")).first()[0] or 1
    blocks = _with_above(_read_blocks(spark, f"{path}/documents", 0), _upper_paths(spark, f"{path}/documents", tiers, levels))
    blocks = blocks.join(top, "tree").withColumn("above", F.concat("above", "top_path"))
    return _paths(blocks, levels, "subroot binary, root binary").select("doc_id", "leaf", "subroot", "root", "path")


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest (hexadecimal) and its path; equal to the root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda x, step: F.sha2(F.concat(_hex(step["before"]), x, _hex(step["after"])), 256))


def siblings(path: Column) -> Column:
    """All digests of a path, joined as hexadecimal text."""
    return F.array_join(F.transform(path, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), "")
