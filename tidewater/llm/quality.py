"""Text quality from a factorisation machine over words, structure and metadata.

Features are the hashed words of a text, its structure (shares of letters, digits and marks,
repeated words and lines, lengths), each cut into steps, and the columns that a caller names
as metadata. Besides a weight, each feature has a short vector; the product of two vectors is
the weight of both features together, so that pairs never met in training get one too. The sum
over all pairs takes linear time: half the square of the summed vectors less their squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import in_small_batches
from tidewater.llm.hashing import HashedTexts, blocks, running
from tidewater.session import scratch_path

#: Hashed features, and the length of each one's vector; a model takes 2 MB.
BUCKETS = 1 << 16
FACTORS = 7

#: Labelled documents to learn from at most, drawn by a hash of their id.
SAMPLE = 12_000

#: Tasks that train on a share of the sample each, and how often their models are averaged.
PARTS, ROUNDS, PASSES = 8, 3, 8

#: Steps of a structure value between 0 and 1.
STEPS = 24

_BYTES = np.arange(256)
#: Groups of bytes whose share in a text is a feature.
CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, [*b".,;:!?'\"-()"]),
    "space": np.isin(_BYTES, [*b" \t\n\v\f\r"]),
}


@dataclass
class Features:
    """Sparse features of some texts: those of text t lie from starts[t] to starts[t + 1]."""

    starts: np.ndarray
    places: np.ndarray
    values: np.ndarray


@dataclass
class Model:
    """Weight (first column) and vector of each feature, and the bias."""

    weights: np.ndarray
    bias: float

    def margins(self, found: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's margin, the products of its values and vectors, and their sums."""
        products = self.weights[found.places] * found.values[:, None]
        sums = np.add.reduceat(products, found.starts[:-1])
        squares = np.add.reduceat(products[:, 1:] ** 2, found.starts[:-1])
        return self.bias + sums[:, 0] + (sums[:, 1:] ** 2 - squares).sum(1) / 2, products, sums


def _distinct(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different hashes of each owner, with their numbers."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(fresh)
    return owner[first], hashes[first], np.diff(first, append=len(owner))


def features(texts: list[bytes], metadata: list[list[int]]) -> Features:
    """Features of UTF-8 texts; ``metadata`` lists each text's hashed values."""
    count = len(texts)
    shown, lower = HashedTexts(texts), HashedTexts([x.lower() for x in texts])
    sizes = np.maximum(np.diff(shown.bounds) - 1, 1)
    words = np.bincount(lower.owner, minlength=count)
    owner, hashes, times = _distinct(lower.owner, lower.words)
    lines = np.flatnonzero(shown.data == 10)  # each text ends with one
    line_owner = np.searchsorted(shown.bounds, lines, "right") - 1
    line_starts = np.concatenate(([0], lines[:-1] + 1)) if len(lines) else lines
    full = lines > line_starts
    kept_lines = _distinct(line_owner[full], shown.hashes(line_starts[full], lines[full]))[0]
    n_lines = np.maximum(np.bincount(line_owner[full], minlength=count), 1)

    shares = [np.diff(running(kind[shown.data])[shown.bounds]) / sizes for kind in CLASSES.values()]
    shares[-1] = shares[-1] - 1 / sizes  # the line end that parts the texts
    shares += [
        1 - np.clip(sum(shares), 0, 1),  # other marks
        np.bincount(owner, minlength=count) / np.maximum(words, 1),
        np.bincount(kept_lines, minlength=count) / n_lines,
        np.log2(1 + words) / 24, np.log2(1 + words / n_lines) / 16, np.log2(1 + sizes / np.maximum(words, 1)) / 12,
    ]
    steps = (np.sqrt(np.clip(shares, 0, 1)) * (STEPS - 1)).round().astype(np.int64)
    structure = steps + np.arange(len(steps))[:, None] * STEPS

    extra = np.array([len(x) for x in metadata], np.int64)
    rows = np.concatenate((np.tile(np.arange(count), len(steps)), np.repeat(np.arange(count), extra), owner))
    own = len(steps) * STEPS
    places = np.concatenate((structure.ravel(), own + np.array([y for x in metadata for y in x], np.int64) % (BUCKETS - own), own + (hashes % np.uint64(BUCKETS - own)).astype(np.int64)))
    tf = np.log1p(times)
    norm = np.sqrt(np.bincount(owner, tf**2, count))
    values = np.concatenate((np.full(steps.size, 0.5), np.full(extra.sum(), 0.5), tf / norm[owner]))
    order = np.argsort(rows, kind="stable")
    return Features(running(np.bincount(rows, minlength=count)), places[order], values[order].astype(np.float32))


def _hashed_metadata(batch: pa.RecordBatch, names: tuple[str, ...]) -> list[list[int]]:
    """Numbers count by their magnitude, other values as they are; nulls have no feature."""
    def number(name: str, value: object) -> int:
        if isinstance(value, int | float) and not isinstance(value, bool):
            value = f"{np.sign(value)}{np.round(2 * np.log2(1 + abs(value)))}"
        return zlib.crc32(f"{name}={value}".encode())

    columns = [[None if x is None else number(name, x) for x in batch[name].to_pylist()] for name in names]
    return [[x for x in row if x is not None] for row in zip(*columns, strict=True)] if names else [[]] * batch.num_rows


def _featured(batch: pa.RecordBatch, metadata: tuple[str, ...]) -> Iterator[tuple[int, int, Features]]:
    """Features of runs of the batch's rows."""
    texts, extra = [(x or "").encode() for x in batch["text"].to_pylist()], _hashed_metadata(batch, metadata)
    for start, end in blocks(texts):
        yield start, end, features(texts[start:end], extra[start:end])


def _train(model: Model, found: Features, labels: np.ndarray, passes: int, rate: float = 0.1, batch: int = 64) -> Model:
    """Adagrad over the texts in small batches."""
    weights, bias = model.weights.copy(), model.bias
    seen, seen_bias = np.full_like(weights, 1e-3), 1e-3
    draw = np.random.default_rng(0)
    for _ in range(passes):
        order = draw.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            sizes = found.starts[rows + 1] - found.starts[rows]
            starts = running(sizes)
            inner = np.repeat(found.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
            some = Features(starts, found.places[inner], found.values[inner])
            margins, products, sums = Model(weights, bias).margins(some)
            pull = 1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[rows]
            slopes = np.repeat(sums, sizes, 0) - products
            slopes[:, 0] = 1
            slopes *= (np.repeat(pull, sizes) * some.values)[:, None]
            places, inverse = np.unique(some.places, return_inverse=True)
            slope = np.zeros((len(places), weights.shape[1]), np.float32)
            np.add.at(slope, inverse, slopes.astype(np.float32))
            slope = slope / len(rows) + 1e-5 * weights[places]
            seen[places] += slope**2
            weights[places] -= rate * slope / np.sqrt(seen[places])
            seen_bias += pull.mean() ** 2
            bias -= rate * pull.mean() / np.sqrt(seen_bias)
    return Model(weights, float(bias))


def fit(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), sample: int = SAMPLE) -> Model:
    """A model from ``docs`` (doc_id, text and the ``metadata`` columns) and ``labels`` (doc_id, quality).

    At most ``sample`` labelled documents are used. Their features are written once; then tasks
    train on a share each, and the Spark driver averages their models, whose size is fixed. Rows
    without a label are left out, and null texts are empty; without any rows all scores are 0.5.
    """
    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, found in _featured(batch, metadata):
                bounds = list(zip(found.starts[:-1], found.starts[1:], strict=True))
                yield pa.RecordBatch.from_arrays([
                    batch["label"][start:end], batch["part"][start:end], pa.array([found.places[a:b].astype("<u2").tobytes() for a, b in bounds], pa.binary()),
                    pa.array([found.values[a:b].astype("<f4").tobytes() for a, b in bounds], pa.binary()),
                ], ["label", "part", "places", "feature_values"])

    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    chosen = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = chosen.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(PARTS)))
    rows = docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen), "doc_id").select("label", "part", "text", *metadata)
    path, spark = scratch_path(docs.sparkSession, "quality-features"), docs.sparkSession
    kinds = "label int, part int, places binary, feature_values binary"
    in_small_batches(rows).mapInArrow(featured, kinds).write.parquet(path)

    start = np.random.default_rng(0).normal(0, 0.05, (BUCKETS, 1 + FACTORS)).astype(np.float32)
    start[:, 0] = 0
    model = Model(start, 0.0)
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def trained(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["label", "places", "feature_values"])  # the same model in any order of the rows
            places = [np.frombuffer(x, "<u2").astype(np.int64) for x in rows["places"]]
            found = Features(running(np.array([len(x) for x in places])), np.concatenate(places), np.frombuffer(b"".join(rows["feature_values"]), "<f4"))
            new = _train(shared.value, found, rows["label"].to_numpy(), PASSES)
            return pd.DataFrame({"n": [len(rows)], "bias": [new.bias], "weights": [new.weights.tobytes()]})

        stored = spark.read.schema(kinds).parquet(path).repartitionByRange(PARTS, "part")  # a task for each share
        models = stored.groupBy("part").applyInPandas(trained, "n long, bias double, weights binary").toPandas()
        if not len(models):
            return Model(np.zeros_like(start), 0.0)
        models = models.sort_values(["n", "bias"])
        weights = sum(n * np.frombuffer(x, np.float32).reshape(start.shape) for n, x in zip(models["n"], models["weights"], strict=True))
        model = Model((weights / models["n"].sum()).astype(np.float32), float(np.average(models["bias"], weights=models["n"])))
    return model


def score(docs: DataFrame, model: Model, metadata: tuple[str, ...] = (), threshold: float = 0.5) -> DataFrame:
    """All columns of ``docs``, then ``score`` (0 to 1) and ``predicted`` (1 from the threshold on).

    Null texts count as empty, and both are scored by their structure; repeated rows score alike.
    Columns named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "predicted")
    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in docs.schema)
    names = docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [shared.value.margins(found)[0] for _, _, found in _featured(batch, metadata)]
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *margins]), -30, 30)))
            columns = [pa.array(scores, pa.float64()), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*names, "score", "predicted"])

    return in_small_batches(docs).mapInArrow(scored, f"{kinds}, score double, predicted int")
