"""Toxic documents and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: a document is toxic when any of its sentences is. Each sentence
gets a logistic score from the words and word stems in it; a document's score is the noisy-or of its
sentences' scores, 1 - prod(1 - p). The gradient of the document's likelihood flows back to
the sentences in proportion to their share in it, so the model finds the offending ones
although nobody marked them.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import in_small_batches

SENTENCE = re.compile(rb"[.!?\n]+(?=\s|$)|\n")
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Hashed words; the weights take 1 MB.
BUCKETS = 1 << 18

#: Letters of a word's stem.
STEM = 5

#: Labelled documents to learn from at most, drawn by a hash of their id.
SAMPLE = 12_000

#: Words of the sample that a training pass gathers at once.
GATHERED = 1 << 19

#: Cached words of a Python worker.
CACHED_WORDS = 300_000


def _sentences(text: str | None) -> Iterator[set[bytes]]:
    """Different lower-case words of each sentence that has any, one sentence at a time."""
    return filter(None, (set(WORD.findall(x)) for x in SENTENCE.split((text or "").encode().lower())))


def _buckets(word: bytes) -> list[int]:
    """Buckets of a word and, since inflected words share it, of its stem."""
    stem = word.decode()[:STEM].encode()
    return [zlib.crc32(x) % BUCKETS for x in ([word, b"^" + stem] if stem != word else [word])]


class _WordWeights(dict):
    """A word's weight with its stem's, kept for the words met so far."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        weight = self[word] = float(self.weights[_buckets(word)].sum())
        return weight


def _noisy_or(log_rest: np.ndarray) -> np.ndarray:
    return -np.expm1(log_rest)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, passes: int = 60, rate: float = 0.15, decay: float = 2e-4) -> np.ndarray:
    """Weights by bucket, and the bias last, from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``sample`` labelled documents are used. Each sends its sentences' bucket numbers
    to the Spark driver, where Adam lowers the negative log-likelihood of the labels. Rows
    without label or text are left out; without any such rows all scores are low.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [[np.array([b for w in x for b in _buckets(w)], "<u4") for x in _sentences(text)] for text in batch["text"]]
            yield pd.DataFrame({
                "toxic": batch["toxic"], "buckets": [b"".join(x.tobytes() for x in row) for row in rows],
                "sizes": [np.array([len(x) for x in row], "<u4").tobytes() for row in rows],
            })

    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.filter("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    weights = np.zeros(BUCKETS + 1)
    weights[-1] = -6.0
    rows = texts.mapInPandas(hashed, "toxic int, buckets binary, sizes binary").toPandas()
    rows = rows[rows["sizes"].map(len) > 0]
    if not len(rows):
        return weights
    rows = rows.sort_values(["toxic", "buckets"])  # the same sums in any order of the tasks
    sizes = [np.frombuffer(x, "<u4") for x in rows["sizes"]]
    return _trained(rows["toxic"].to_numpy() > 0, sizes, b"".join(rows.pop("buckets")), weights, passes, rate, decay)


def _trained(toxic: np.ndarray, sizes: list[np.ndarray], buckets: bytes, weights: np.ndarray, passes: int, rate: float, decay: float) -> np.ndarray:
    """The weights after training on documents with sentences of the given sizes.

    Only the buckets themselves are held for all words; what a pass computes for each word is
    gathered for a run of sentences at a time.
    """
    found = np.frombuffer(buckets, "<u4")
    known = np.zeros(BUCKETS, bool)
    known[found] = True
    used, places = np.flatnonzero(known), np.cumsum(known) - 1
    lengths = np.concatenate(sizes).astype(np.int64)
    ends = np.cumsum(lengths)
    starts = np.concatenate(([0], np.cumsum([len(x) for x in sizes])))[:-1]
    doc_of = np.repeat(np.arange(len(sizes)), [len(x) for x in sizes])
    cuts = np.unique(np.concatenate(([0], np.searchsorted(ends, np.arange(GATHERED, ends[-1], GATHERED)), [len(ends)])))

    def runs() -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Runs of sentences, with the number and the sentence of each word in them."""
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            words = found[ends[first] - lengths[first] : ends[last - 1]]
            yield slice(first, last), places[words], np.repeat(np.arange(last - first), lengths[first:last])

    values = np.append(np.zeros(len(used)), weights[-1])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, passes + 1):
        margin = np.concatenate([np.bincount(owner, values[features], run.stop - run.start) for run, features, owner in runs()]) + values[-1]
        log_rest = np.add.reduceat(-np.logaddexp(0, margin), starts)  # log of the chance that no sentence is toxic
        score = np.clip(_noisy_or(log_rest), 1e-9, 1)
        pull = np.where(toxic, (1 - score) / score, -1.0)[doc_of] / (1 + np.exp(-margin))
        pulls = np.zeros(len(used))
        for run, features, owner in runs():
            np.add.at(pulls, features, pull[run][owner])  # in the order of the words, however they are parted
        slope = -np.append(pulls, pull.sum()) / len(toxic)
        slope[:-1] += decay * np.sign(values[:-1])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    weights = weights.copy()
    weights[used], weights[-1] = values[:-1], values[-1]
    return weights


def score(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """All columns of ``docs``, then ``score``, ``predicted`` (1 from the threshold on) and ``offending``.

    ``offending`` lists the sentences, numbered from 0, whose own score reaches the threshold.
    Texts without words, null ones too, score 0. Columns of these names are replaced; repeated
    rows score alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    docs = docs.drop("score", "predicted", "offending")
    names = docs.columns
    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in docs.schema)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, words = float(model.value[-1]), _WordWeights(model.value)
        for batch in batches:
            scores, places = [], []
            for text in batch["text"]:
                margins = np.array([math.fsum(map(words.__getitem__, x)) for x in _sentences(text.as_py())]) + bias
                scores.append(float(_noisy_or(-np.logaddexp(0, margins).sum())))
                places.append(np.flatnonzero(1 / (1 + np.exp(-margins)) >= threshold).tolist())
            columns = [pa.array(scores, pa.float64()), pa.array([int(x >= threshold) for x in scores], pa.int32()), pa.array(places, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*names, "score", "predicted", "offending"])

    return in_small_batches(docs).mapInArrow(scored, f"{kinds}, score double, predicted int, offending array<int>")
