"""Near-duplicate texts by an LSH forest over MinHash signatures, verified exactly.

Texts are compared by their sets of five-word shingles. Each tree of the forest sorts all texts
by a signature of its own, of eight one-byte MinHash labels, so a node of its trie is a run of
texts with one prefix, and similar texts share long prefixes in some trees.

The search starts at whole signatures and compares the texts below each node. The weakest link
found then tells how short prefixes must be for links like it to meet in some tree with the
target probability, and the search goes on there, until prefixes are short enough for every link
found. Links weaker than all of these are rare: of those at the wanted similarity itself, whole
signatures already find 97 in 100. Sets of texts that were compared before are skipped.

Texts with one set of shingles count as one text throughout. All others below a node are
compared in blocks of bounded size by their whole sets. A pair that meets in several nodes
counts in the first of them. Links are counted and chained to components where they are found;
pairs are never written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import in_small_batches
from tidewater.llm.hashing import HashedTexts, blocks, mixed
from tidewater.session import scratch_path

SHINGLE = 5
TREES = 20

#: Labels of one byte in the signature of a text in one tree.
SIGNATURE = 8

#: Texts of a group in one comparison, at most twice as many.
BLOCK = 256


def matched_prefix(similarity: float, recall: float, trees: int = TREES, longest: int = SIGNATURE) -> int:
    """The longest prefix at which a pair of this similarity meets with the probability ``recall``."""
    for length in range(longest, 0, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    raise ValueError(f"{trees} trees cannot reach a recall of {recall}")


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted hashes of each text's different shingles. A text of under five words has one, of all.

    Hashing takes many times a text's bytes of memory, so long lists are hashed in parts.
    """
    return [x for at, end in blocks(texts) for x in _shingle_sets(texts[at:end])]


def _shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    block = HashedTexts(texts)
    counts = np.bincount(block.owner, minlength=len(texts))
    at, found = block.ngrams(SHINGLE)
    parts = np.split(found, np.cumsum(np.bincount(block.owner[at], minlength=len(texts)))[:-1])
    ends = np.cumsum(counts)
    for text in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        digest = hashlib.blake2b(block.words[ends[text] - counts[text] : ends[text]].tobytes(), digest_size=8).digest()
        parts[text] = np.frombuffer(digest, np.uint64)
    return [np.unique(x) for x in parts]


def signatures(sets: list[np.ndarray], trees: int) -> np.ndarray:
    """The signature of each text in each tree, as bytes in the order of the trie. No set may be empty."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    seeds = mixed(np.arange(1, trees * SIGNATURE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    out = np.zeros((len(sets), trees * SIGNATURE), np.uint8)
    for place, seed in enumerate(seeds):
        out[:, place] = mixed(np.minimum.reduceat((values ^ seed >> np.uint64(7)) * seed, starts)) >> np.uint64(56)
    return out


def _linked(table: pa.Table, similarity: float, trees: int, length: int, before: int | None) -> pa.Table:
    """Links among the texts below a node: their number, a text that each is chained to, and the weakest.

    Links that share a prefix of ``length`` in an earlier tree, or one of ``before`` in any, are counted there.
    """
    firsts = {name: place for place, name in reversed([*enumerate(table["content"].to_pylist())])}
    table = table.take(sorted(firsts.values()))  # a repeated row of docs brings its text twice
    tree, sides = table["tree"][0].as_py(), table["side"].to_numpy()
    crossing = table["low"][0].as_py() != table["high"][0].as_py()
    names = table["content"].to_pylist()
    sets = shingle_sets([x.encode() for x in table["text"].to_pylist()])
    labels = np.frombuffer(b"".join(table["labels"].to_pylist()), ">u8").astype(np.uint64).reshape(-1, trees)
    sizes = np.array([len(x) for x in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1  # shingles of one text alone don't meet any
    rows, columns = np.repeat(np.arange(len(sets)), sizes)[shared], np.unique(columns[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = min(max(1, (1 << 22) // len(sets)), int(columns.max(initial=0)) + 1)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        low, high = np.searchsorted(columns, (first, first + width))
        part = np.zeros((len(sets), width), np.float32)
        part[rows[low:high], columns[low:high] - first] = 1
        common += part @ part.T
    similar = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    left, right = np.nonzero(np.triu(similar, 1) & ((sides[:, None] != sides) | (not crossing)))
    differing = labels[left] ^ labels[right]
    new = (differing[:, :tree] >> np.uint64(64 - 8 * length) != 0).all(1)
    if before:
        new &= (differing >> np.uint64(64 - 8 * before) != 0).all(1)
    shared = common[left, right]
    weakest = float((shared / (sizes[left] + sizes[right] - shared)).min(initial=1))
    links = np.bincount(np.concatenate((left[new], right[new])), minlength=len(sets))
    roots = list(range(len(sets)))

    def root(x: int) -> int:
        while roots[x] != x:
            roots[x] = x = roots[roots[x]]
        return x

    for a, b in zip(left.tolist(), right.tolist(), strict=True):
        a, b = root(a), root(b)
        roots[max(a, b)] = min(a, b)
    chained = [names[root(x)] for x in range(len(sets))]
    found = pa.table({
        "content": pa.array(names, pa.binary()), "links": pa.array(links, pa.int64()), "chained": pa.array(chained, pa.binary()),
        "weakest": pa.array([weakest] * len(sets), pa.float64()),
    })
    return found.filter(np.bincount(np.concatenate((left, right)), minlength=len(sets)) > 0)


def components(edges: DataFrame) -> DataFrame:
    """The least node (``root``) that each ``node`` of the edges (a, b) hangs together with.

    Alternates two star steps until nothing changes: each node links its larger, then its
    smaller neighbours to the least one. The number of steps grows with the logarithm of the
    longest chain, and each is checkpointed.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())

    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while before != (before := state(edges)):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a != b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = smaller.union(least.select("a", F.col("root").alias("b"))).filter("a != b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _nodes(forest: DataFrame, length: int) -> DataFrame:
    """Nodes at a depth of ``length`` with two texts or more: tree, prefix, size and a fingerprint (x, y) of their texts."""
    return forest.groupBy("tree", F.substring("signature", 1, length).alias("prefix")).agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("content")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "content")).alias("y")
    ).filter("size > 1")


def _compared(forest: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: float, trees: int, length: int, before: int | None) -> DataFrame:
    """Links among the texts below the given nodes; see ``_linked``."""
    # Large nodes are dealt into blocks, and each text goes to all comparisons of its block.
    count = F.ceil(F.col("size") / BLOCK).cast("int")
    side = F.pmod(F.xxhash64(F.lit(2), "content"), count).cast("int")
    members = forest.withColumn("prefix", F.substring("signature", 1, length)).join(nodes, ["tree", "prefix"])
    members = members.select("content", "tree", "prefix", side.alias("side"), F.explode(F.sequence(F.lit(0), count - 1)).alias("other"))
    dealt = members.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other").join(texts, "content")
    return dealt.groupBy("tree", "prefix", "low", "high").applyInArrow(
        lambda table: _linked(table, similarity, trees, length, before), "content binary, links long, chained binary, weakest double"
    ).checkpoint()


def _search(forest: DataFrame, texts: DataFrame, similarity: float, recall: float, trees: int) -> DataFrame:
    """Links (content, links, chained) below the nodes of a forest, at ever shorter prefixes until the target recall."""
    length, before, needed = SIGNATURE + 1, None, SIGNATURE
    known = found = None
    while needed < length:
        length, before = needed, length if found is not None else None
        # Of nodes with the same texts, only the one in the first tree, and none that was compared before.
        nodes = _nodes(forest, length).groupBy("size", "x", "y").agg(F.min(F.struct("tree", "prefix")).alias("node"))
        nodes = (nodes if known is None else nodes.join(known.select("size", "x", "y"), ["size", "x", "y"], "left_anti")).select("size", "x", "y", "node.*").checkpoint()
        known = nodes if known is None else known.union(nodes)
        links = _compared(forest, nodes, texts, similarity, trees, length, before)
        found = links if found is None else found.union(links)
        weakest = found.agg(F.min("weakest")).first()[0]
        needed = length if weakest is None else matched_prefix(max(weakest, similarity), recall, trees)
    return found.drop("weakest")


def similar_texts(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, trees: int = TREES) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, text_key, class_id, class_text and n_links.

    ``text_key`` is xxhash64(text). ``class_id`` and ``class_text`` are the least doc_id, null
    after all others, and its text_key among all texts that links chain together. Only both
    tell classes apart, as unrelated texts may have the same doc_id or none. ``n_links`` is the
    number of different texts that are similar to this one; copies share it. Texts without
    words, null ones too, are similar to none and form classes of their own; other columns are
    left out.
    """
    spark = docs.sparkSession

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(x or "").encode() for x in batch["text"]]
            for at, end in blocks(texts):
                sets = shingle_sets(texts[at:end])
                full = [x for x in sets if len(x)]
                labels = iter(signatures(full, trees)) if full else iter(())
                rows = [(hashlib.blake2b(x.tobytes(), digest_size=16).digest(), next(labels).tobytes()) if len(x) else (None, None) for x in sets]
                yield batch.iloc[at:end][["doc_id", "text_key"]].assign(content=[x[0] for x in rows], labels=[x[1] for x in rows])

    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    path = scratch_path(spark, "signatures")
    in_small_batches(docs).mapInPandas(signed, "doc_id long, text_key long, content binary, labels binary").write.parquet(path)
    rows = spark.read.parquet(path)
    texts = rows.filter("content IS NOT NULL").groupBy("content").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias("sample"), F.min("labels").alias("labels")
    )

    # The forest keeps what shares the shortest prefix that may be needed, in the order of its tries.
    places = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    entries = texts.select("content", "labels", places).select("content", "tree", F.expr(f"substring(labels, tree * {SIGNATURE} + 1, {SIGNATURE})").alias("signature"))
    shortest = matched_prefix(similarity, recall, trees)
    shared = entries.withColumn("prefix", F.substring("signature", 1, shortest)).join(_nodes(entries, shortest).select("tree", "prefix"), ["tree", "prefix"])
    path = scratch_path(spark, "forest")
    order = ["tree", "signature", "content"]  # the last one splits long runs of equal signatures
    shared.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    forest = spark.read.parquet(path)
    wanted = texts.join(forest.select("content").distinct(), "content").select("content", "labels", "sample.*")
    same = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_key") == F.col("w.text_key"))
    path = scratch_path(spark, "compared-texts")
    docs.alias("d").join(wanted.alias("w"), same).select("content", "labels", "text").write.parquet(path)
    found = _search(forest, spark.read.parquet(path), similarity, recall, trees)

    links = found.groupBy("content").agg(F.sum("links").alias("n_links"))
    roots = components(found.select(F.col("content").alias("a"), F.col("chained").alias("b")))
    known = texts.select("content", "sample").join(roots.withColumnRenamed("node", "content"), "content", "left").join(links, "content", "left")
    known = known.withColumn("root", F.coalesce("root", "content"))
    classes = known.groupBy("root").agg(F.min("sample").alias("least"))
    least = F.col("least.doc_id").alias("class_id"), F.col("least.text_key").alias("class_text")
    known = known.join(classes, "root").select("content", *least, F.coalesce("n_links", F.lit(0)).alias("n_links"))
    wordless = F.col("content").isNull()
    return rows.join(known, "content", "left").select(
        "doc_id", "text_key", F.when(wordless, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(wordless, F.col("text_key")).otherwise(F.col("class_text")).alias("class_text"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def distinct_texts(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``docs`` with one document of each class of similar texts, the one with the least doc_id.

    A document without an id stands for its class only where no other has one. Rows that repeat
    both doc_id and text are one document and stay together.
    """
    first = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_text"))
    kept = similar_texts(docs, similarity, recall).filter(first).select(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__text"))
    same = F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__text"))
    return docs.join(kept, same, "left_semi")
