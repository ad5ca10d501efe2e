"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

Both encode the same bytes, so a text's tokens are compared by the offsets where they end.
Between two neighbouring ends lies a stretch of one token of each, which links them. Where both
end, a group closes. Many texts are aligned at once, one after the other: each text ends a token
of both, so no group reaches into the next.

Tokens that share bytes are linked. The count of a pair of tokens is the number of documents
that link it; ``link_scores`` tells how common a document's links are in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import in_small_batches
from tidewater.llm.hashing import running
from tidewater.llm.tokens import byte_letters, encoder
from tidewater.session import scratch_path

#: Pairs whose counts are sent to the executors in one pass; they take 17 MB.
BLOCK_PAIRS = 1 << 20

#: Links that a task counts before it passes their counts on.
HELD_LINKS = 1 << 22

#: Characters of the texts aligned at once, so that their arrays stay small; a longer text goes alone.
ALIGNED_CHARS = 1 << 18

ALIGNED_TYPE = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


def shared_run(ends_a: list[int], ends_b: list[int], at_a: int, at_b: int) -> int:
    """How many ends from these places on are equal. The lists close with a value that the other doesn't hold."""
    length, step = 0, 1
    while ends_a[at_a + length : at_a + length + step] == ends_b[at_b + length : at_b + length + step]:
        length, step = length + step, 2 * step
    while step > 1:
        step //= 2
        if ends_a[at_a + length : at_a + length + step] == ends_b[at_b + length : at_b + length + step]:
            length += step
    return length


def align(ids_a: np.ndarray, ids_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links as ``a << 16 | b``, in order, of two encodings that end at the same byte; each token has a byte at least.

    Also, for each group, how many links and tokens of each encoding there are up to its end.
    """
    ended = np.zeros(ends_a[-1] + 1 if len(ends_a) else 0, np.uint8)
    ended[ends_a] = 1
    ended[ends_b] += 2
    ended = ended[ended > 0]
    in_a, in_b = ended & 1, ended >> 1
    done_a, done_b = np.cumsum(in_a, dtype=np.int64), np.cumsum(in_b, dtype=np.int64)
    links = ids_a[done_a - in_a].astype("<u4") << 16 | ids_b[done_b - in_b]
    closing = np.flatnonzero(ended == 3)
    return links, closing + 1, done_a[closing], done_b[closing]


def group_letters(ids_a: np.ndarray, ids_b: np.ndarray, upto_a: np.ndarray, upto_b: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The text ``;a1,a2|b1;a3|b2,b3`` of groups that end at these numbers of tokens, in eight bytes a token with zeros between.

    ``numbers`` holds the digits of each id behind a zero byte, where its separator goes.
    """
    sizes_a, sizes_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
    letters = np.empty(len(ids_a) + len(ids_b), "<u8")
    letters[np.arange(len(ids_a)) + np.repeat(upto_b - sizes_b, sizes_a)] = numbers[ids_a]
    letters[np.arange(len(ids_b)) + np.repeat(upto_a, sizes_b)] = numbers[ids_b]
    separators = letters.view(np.uint8)[::8]
    separators[:] = ord(",")
    separators[upto_a - sizes_a + upto_b - sizes_b] = ord(";")
    separators[upto_a + upto_b - sizes_b] = ord("|")
    return letters


class _Pair:
    """Both tokenizers of a worker, with the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece

        self.first = encoder(byte_level, plain=True)
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        values = {letter: byte for byte, letter in byte_letters().items()}
        names = [self.first.tokenizer.id_to_token(x) for x in range(self.first.tokenizer.get_vocab_size())]
        self.bytes_a = [bytes(values[x] for x in name) if values.keys() >= set(name) else name.encode() for name in names]
        model = self.second
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if model.is_byte(x) else name.replace("▁", " ").encode()
            for x, name in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
        ]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in y]) for y in (self.bytes_a, self.bytes_b))
        self.numbers = np.array([b"\0%d" % x for x in range(1 << 16)], "S8").view("<u8")

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The text's ids in both vocabularies; none where the two don't spell the text alike."""
        if text:
            ids_a = np.frombuffer(self.first.encode(" " + text), "<u2")
            ids_b = self.second.encode(text)
            whole = (" " + text).encode()
            if b"".join(map(self.bytes_a.__getitem__, ids_a.tolist())) == whole == b"".join(map(self.bytes_b.__getitem__, ids_b)):
                return ids_a, np.array(ids_b, "<u2")
        return np.zeros(0, "<u2"), np.zeros(0, "<u2")

    def align(self, texts: list[str | None]) -> list[np.ndarray | list[bytes]]:
        """For each text its numbers of tokens, groups and links, the groups as text, the different links and how often each occurs."""
        encoded = [self.encode(x) for x in texts]
        ids_a, ids_b = (np.concatenate(x) for x in zip(*encoded, strict=True))
        from_a, from_b = (running(np.array([len(x) for x in y], np.int64)) for y in zip(*encoded, strict=True))
        links, upto, upto_a, upto_b = align(ids_a, ids_b, np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b]))
        from_group = np.searchsorted(upto_a, from_a, "right")
        n_links = np.diff(np.append(0, upto)[from_group])

        letters = group_letters(ids_a, ids_b, upto_a, upto_b, self.numbers)
        groups = [letters[x:y].tobytes().translate(None, b"\0")[1:] for x, y in pairwise((from_a + from_b).tolist())]

        rows = np.arange(len(texts) + 1, dtype="<u8") << 32
        pairs, times = np.unique(np.repeat(rows[:-1], n_links) | links, return_counts=True)
        bounds = list(pairwise(np.searchsorted(pairs, rows).tolist()))
        binaries = [[x[start:end].tobytes() for start, end in bounds] for x in (pairs.astype("<u4"), times.astype("<u4"))]
        return [np.diff(from_a), np.diff(from_b), np.diff(from_group), n_links, groups, *binaries]


@cache
def _pair(byte_level: str, pieces: str) -> _Pair:
    """The worker's tokenizers, kept from task to task."""
    return _Pair(byte_level, pieces)


def _parts(texts: list[str | None]) -> Iterator[slice]:
    """Neighbouring texts of about ``ALIGNED_CHARS`` together."""
    start = size = 0
    for at, text in enumerate(texts):
        length = len(text or "")
        if at > start and size + length > ALIGNED_CHARS:
            yield slice(start, at)
            start, size = at, 0
        size += length
    if texts:
        yield slice(start, len(texts))


def aligned(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The token groups of each text of ``docs`` (doc_id, text) under two vocabulary files.

    ``byte_level`` is read by tokenizers and encodes a blank and the text, ``pieces`` by
    sentencepiece, which puts that blank itself. Strings of special tokens are plain text.
    ``groups`` reads ``a1,a2|b1;a3|b2,b3``, with the ids of each group in order. ``pairs`` holds
    the different links as unsigned 32-bit integers, ``a << 16 | b``, and ``times`` how often each
    occurs. Null and empty texts, and those that the second vocabulary can't spell, have no
    tokens. Repeated rows are aligned once each; other columns are left out.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _pair(byte_level, pieces)
        names, kinds = [x.split()[0] for x in ALIGNED_TYPE.split(", ")], [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
        for batch in batches:
            doc_ids, texts = batch["doc_id"], batch["text"].to_pylist()
            for part in _parts(texts):
                yield pa.RecordBatch.from_arrays([doc_ids[part], *map(pa.array, both.align(texts[part]), kinds)], names)

    return in_small_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).mapInArrow(found, ALIGNED_TYPE)


def pair_counts(found: DataFrame) -> DataFrame:
    """Each linked pair of tokens with the number of rows of ``found`` that hold it, and whether no partner of ``a`` has more."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate([np.zeros(0, "<u4"), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts.astype(np.int64))], ["pair", "n"])

        for batch in batches:
            for pairs in batch["pairs"]:
                held.append(np.frombuffer(pairs.as_py(), "<u4"))
                size += len(held[-1])
                if size >= HELD_LINKS:
                    yield flush()
                    held, size = [], 0
        yield flush()

    counts = found.select("pairs").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    partners = Window.partitionBy(F.shiftright("pair", 16))  # as many as the second vocabulary has tokens, at most
    return counts.select("pair", "n", (F.col("n") == F.max("n").over(partners)).alias("best"))


def _scored(found: DataFrame, counts: DataFrame) -> DataFrame:
    """What the links of each row add up to, as far as ``counts`` holds their pairs."""
    known = counts.toPandas().sort_values("pair")
    known = tuple(known[x].to_numpy(y) for x, y in (("pair", "<u4"), ("n", "<i8"), ("best", bool)))
    shared = found.sparkSession.sparkContext.broadcast(known)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            rows = [np.frombuffer(x.as_py(), "<u4") for x in batch["pairs"]]
            wanted = np.concatenate([np.zeros(0, "<u4"), *rows])
            times = np.frombuffer(b"".join(x.as_py() for x in batch["times"]), "<u4").astype(np.int64)
            places = np.minimum(np.searchsorted(pairs, wanted), max(len(pairs) - 1, 0))
            times = times * (pairs[places] == wanted) if len(pairs) else times[:0]
            bounds = running(np.array([len(x) for x in rows], np.int64))
            sums = [np.diff(running(times * x[places])[bounds]) if len(pairs) else np.zeros(len(rows), np.int64) for x in (best, counts)]
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, sums)], ["row", "n_best", "count_sum"])

    return found.select("row", "pairs", "times").mapInArrow(summed, "row long, n_best long, count_sum long")


def link_scores(docs: DataFrame, byte_level: str, pieces: str, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """``aligned`` with a digest of the groups instead of their text, and each document's links against the corpus.

    ``n_best`` counts the links to the partner that most documents link to the same token of the
    first vocabulary, ties included; ``count_sum`` adds the counts of all links. The counts reach
    the executors in blocks of about ``block_pairs``, with a pass over the links for each.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = aligned(docs, byte_level, pieces).withColumn("groups_sha256", digest).drop("groups")
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/links")
    found = spark.read.parquet(f"{path}/links")
    pair_counts(found).write.parquet(f"{path}/counts")
    counts = spark.read.schema("pair long, n long, best boolean").parquet(f"{path}/counts")
    blocks = max(1, -(-counts.count() // block_pairs))
    parts = [_scored(found, counts.filter(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == x)) for x in range(blocks)]
    scores = reduce(DataFrame.union, parts).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.drop("pairs", "times").join(scores, "row").drop("row")
