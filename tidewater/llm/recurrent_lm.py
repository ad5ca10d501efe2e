"""Log-likelihood of whole documents under a gated recurrent language model.

Words are grouped into symbols: a frequent word is its own symbol, and all others share one
with the words of the same ending. A gated recurrent unit reads the symbols and predicts the
next one through an output softmax in two factors, the symbol's class and the symbol within
its class. A word's probability is that of its symbol times its share of the symbol's count.

The counts cover all training documents. So does the network's training: it runs in turns,
each over its own part of the documents. In a turn every task starts from the current
weights, trains on its documents by backpropagation through windows of time, and the tasks'
weights are averaged by the words they saw. The hidden state is carried from window to
window, both in training and in scoring, and starts anew with each document.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_path

#: Symbols are CLASSES x MEMBERS; the first one ends a document.
CLASSES, MEMBERS = 24, 24
SYMBOLS = CLASSES * MEMBERS
FREQUENT = 400
HIDDEN = 16

#: Steps of time in a window, documents side by side, and turns of training.
WINDOW, LANES, TURNS = 24, 384, 3

#: Words whose counts go to every task; the counts of all others are joined.
BROADCAST_WORDS = 100_000

#: Different words that a task counts before it passes their counts on.
COUNTED = 500_000

#: Training cuts longer documents here, so that enough of them lie side by side. Scoring doesn't.
SEGMENT = 2048

#: Tasks that average the trained weights.
AVERAGING = 16

#: Words that a task reads ahead to lay documents side by side.
AHEAD = 4_000_000

END = b""
_LOWER = bytes(x + 32 if 65 <= x <= 90 else x for x in range(256))

Weights = dict[str, np.ndarray]


def words(text: str | None) -> list[bytes]:
    """Words between white space in ASCII, with small letters for A to Z, then the end."""
    return [*(text or "").encode().translate(_LOWER).split(), END]


def ending(word: bytes) -> int:
    """The shared symbol of rare words with these last three bytes."""
    return FREQUENT + 1 + zlib.crc32(word.rstrip(b".,")[-3:] + word[-1:] * word.endswith((b".", b","))) % (SYMBOLS - FREQUENT - 1)


def start_weights(counts: np.ndarray | None = None) -> Weights:
    """Small weights, alike in every run; with the symbols' counts, they predict these at first."""
    draw = np.random.default_rng(1)
    shapes = {
        "input": (SYMBOLS, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "bias": (3 * HIDDEN,),
        "class": (HIDDEN, CLASSES), "class_bias": (CLASSES,), "member": (CLASSES, HIDDEN, MEMBERS), "member_bias": (CLASSES, MEMBERS),
    }
    weights = {name: (draw.normal(0, 0.1, shape) if "bias" not in name else np.zeros(shape)).astype(np.float32) for name, shape in shapes.items()}
    if counts is not None:
        counts = (counts + 0.5).reshape(CLASSES, MEMBERS)
        weights["class_bias"] += np.log(counts.sum(1) / counts.sum()).astype(np.float32)
        weights["member_bias"] += np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)
        weights["class"] *= 0.1
        weights["member"] *= 0.1
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def forward(weights: Weights, symbols: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states before each symbol of a window (time x lanes), one more at the end, and the gates.

    ``fresh`` marks the first symbols of documents, before which the state is zero.
    """
    steps, gates = [state], []
    for now, new in zip(symbols, fresh, strict=True):
        state = steps[-1]
        if new.any():
            state = steps[-1] = state * ~new[:, None]
        given, kept = weights["input"][now] + weights["bias"], state @ weights["state"]
        reset = _sigmoid(given[:, :HIDDEN] + kept[:, :HIDDEN])
        update = _sigmoid(given[:, HIDDEN : 2 * HIDDEN] + kept[:, HIDDEN : 2 * HIDDEN])
        new_state = np.tanh(given[:, 2 * HIDDEN :] + reset * kept[:, 2 * HIDDEN :])
        gates.append((reset, update, new_state, kept[:, 2 * HIDDEN :]))
        steps.append(new_state + update * (state - new_state))
    return np.stack(steps), gates


def outputs(weights: Weights, states: np.ndarray, symbols: np.ndarray, slopes: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each symbol after its state; with ``slopes``, adds to them and returns the states' slope."""
    kinds, members = np.divmod(symbols, MEMBERS)
    rows = np.arange(len(symbols))
    chance = _softmax(states @ weights["class"] + weights["class_bias"])
    logs = np.log(chance[rows, kinds] + 1e-30)
    back = None
    if slopes is not None:
        chance[rows, kinds] -= 1
        slopes["class"] += states.T @ chance
        slopes["class_bias"] += chance.sum(0)
        back = chance @ weights["class"].T
    order = np.argsort(kinds, kind="stable")
    bounds = np.searchsorted(kinds[order], np.arange(CLASSES + 1))
    for kind in range(CLASSES):
        at = order[bounds[kind] : bounds[kind + 1]]
        if not len(at):
            continue
        chance = _softmax(states[at] @ weights["member"][kind] + weights["member_bias"][kind])
        rows = np.arange(len(at))
        logs[at] += np.log(chance[rows, members[at]] + 1e-30)
        if slopes is not None:
            chance[rows, members[at]] -= 1
            slopes["member"][kind] += states[at].T @ chance
            slopes["member_bias"][kind] += chance.sum(0)
            back[at] += chance @ weights["member"][kind].T
    return logs, back


def gradient(weights: Weights, symbols: np.ndarray, fresh: np.ndarray, used: np.ndarray, state: np.ndarray) -> tuple[Weights, np.ndarray, float]:
    """Slopes of the mean negative log-likelihood over a window, the last state and the mean."""
    slopes = {name: np.zeros_like(x) for name, x in weights.items()}
    states, gates = forward(weights, symbols, fresh, state)
    flat = used.ravel()
    logs, out = outputs(weights, states[:-1].reshape(-1, HIDDEN)[flat], symbols.ravel()[flat], slopes)
    back = np.zeros((symbols.size, HIDDEN), np.float32)
    back[flat] = out
    back = back.reshape(*symbols.shape, HIDDEN)
    given = np.empty((*symbols.shape, 3 * HIDDEN), np.float32)
    carried = np.zeros_like(state)
    for step in range(len(symbols) - 1, -1, -1):
        reset, update, new, kept = gates[step]
        before = states[step]
        fresh_slope = carried * (1 - update) * (1 - new**2)
        given[step, :, 2 * HIDDEN :] = fresh_slope
        given[step, :, HIDDEN : 2 * HIDDEN] = carried * (before - new) * update * (1 - update)
        given[step, :, :HIDDEN] = fresh_slope * kept * reset * (1 - reset)
        inner = given[step].copy()
        inner[:, 2 * HIDDEN :] *= reset
        slopes["state"] += before.T @ inner
        carried = (carried * update + inner @ weights["state"].T + back[step]) * ~fresh[step][:, None]
    given = given.reshape(-1, 3 * HIDDEN)
    slopes["bias"] = given.sum(0)
    order = np.argsort(symbols.ravel(), kind="stable")
    present, starts = np.unique(symbols.ravel()[order], return_index=True)
    slopes["input"][present] = np.add.reduceat(given[order], starts)
    count = max(1, int(flat.sum()))
    return {name: x / count for name, x in slopes.items()}, states[-1], -float(logs.sum()) / count


def lanes(documents: list[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents laid one after the other in lanes of about the same length.

    Returns symbols, and where they begin a document (both time x lanes), and each place's document or -1.
    """
    total, longest = sum(map(len, documents)), max(map(len, documents))
    count = max(1, min(count, total // longest + 1))
    filled = np.zeros(count, np.int64)
    places = np.empty((len(documents), 2), np.int64)
    for number in sorted(range(len(documents)), key=lambda x: -len(documents[x])):
        lane = int(filled.argmin())
        places[number] = filled[lane], lane
        filled[lane] += len(documents[number])
    symbols, owners = np.zeros((filled.max(), count), np.uint16), np.full((filled.max(), count), -1, np.int32)
    fresh = np.zeros(symbols.shape, bool)
    for number, (start, lane) in enumerate(places):
        symbols[start : start + len(documents[number]), lane] = documents[number]
        owners[start : start + len(documents[number]), lane] = number
        fresh[start, lane] = True
    return symbols, fresh, owners


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Rows of about AHEAD words together, with their symbols."""
    kept, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = batch.iloc[at : at + 500]
            kept.append(rows)
            size += sum(map(len, rows["symbols"])) // 2
            if size >= AHEAD:
                rows = pd.concat(kept)
                yield rows, [np.frombuffer(x, "<u2") for x in rows["symbols"]]
                kept, size = [], 0
    if size:
        rows = pd.concat(kept)
        yield rows, [np.frombuffer(x, "<u2") for x in rows["symbols"]]


def train_turn(documents: DataFrame, weights: Weights, rate: float) -> Weights:
    """One turn of training over the ``symbols`` of all documents; tasks' weights are averaged."""
    start = documents.sparkSession.sparkContext.broadcast(weights)

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = {name: x.copy() for name, x in start.value.items()}
        first, second = ({name: np.zeros_like(x) for name, x in own.items()} for _ in range(2))
        seen = step = 0
        for _, texts in _groups(batches):
            texts = [x[at : at + SEGMENT] for x in texts for at in range(0, len(x), SEGMENT)]
            symbols, fresh, owners = lanes(texts, LANES)
            state = np.zeros((symbols.shape[1], HIDDEN), np.float32)
            for at in range(0, len(symbols), WINDOW):
                used = owners[at : at + WINDOW] >= 0
                slopes, state, _ = gradient(own, symbols[at : at + WINDOW], fresh[at : at + WINDOW], used, state)
                seen += int(used.sum())
                step += 1
                for name, slope in slopes.items():
                    first[name] += 0.1 * (slope - first[name])
                    second[name] += 0.01 * (slope**2 - second[name])
                    own[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)
        if seen:
            yield pd.DataFrame({"seen": [seen], "weights": [b"".join(x.astype("<f8").tobytes() for x in own.values())]})

    def averaged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, sums = 0, np.zeros(1)
        for batch in batches:
            for seen, data in zip(batch["seen"], batch["weights"], strict=True):
                sums = sums + seen * np.frombuffer(data, "<f8")
                total += seen
        if total:
            yield pd.DataFrame({"seen": [total], "weights": [(sums / total).tobytes()]})

    kinds = "seen long, weights binary"
    parts = documents.select("symbols").mapInPandas(trained, kinds).repartition(AVERAGING).mapInPandas(averaged, kinds).collect()
    if not parts:
        return weights
    mean = np.average([np.frombuffer(x.weights, "<f8") for x in parts], axis=0, weights=[x.seen for x in parts])
    cuts = np.cumsum([x.size for x in weights.values()])[:-1]
    return {name: part.reshape(x.shape).astype(np.float32) for (name, x), part in zip(weights.items(), np.split(mean, cuts), strict=True)}


def score(documents: DataFrame, weights: Weights) -> DataFrame:
    """The rows of ``documents`` with ``symbol_score``, the log10 probability of all their symbols."""
    model = documents.sparkSession.sparkContext.broadcast(weights)
    kept = documents.drop("symbols")
    names = kept.columns

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in _groups(batches):
            symbols, fresh, owners = lanes(texts, LANES)
            state, sums = np.zeros((symbols.shape[1], HIDDEN), np.float32), np.zeros(len(texts))
            for at in range(0, len(symbols), WINDOW):
                now, owner = symbols[at : at + WINDOW], owners[at : at + WINDOW].ravel()
                states, _ = forward(model.value, now, fresh[at : at + WINDOW], state)
                state, used = states[-1], owner >= 0
                logs, _ = outputs(model.value, states[:-1].reshape(-1, HIDDEN)[used], now.ravel()[used])
                sums += np.bincount(owner[used], logs, len(texts))
            yield rows[names].assign(symbol_score=sums / np.log(10))

    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in kept.schema)
    return documents.mapInPandas(scored, f"{kinds}, symbol_score double")


def word_counts(docs: DataFrame) -> DataFrame:
    """Each word of the texts with its count and the shared symbol of its ending."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"word": list(counts), "symbol": [ending(x) for x in counts], "count": list(counts.values())})

        for batch in batches:
            for text in batch["text"]:
                counts.update(words(text))
                if len(counts) >= COUNTED:
                    yield rows()
                    counts.clear()
        yield rows()

    found = docs.select("text").mapInPandas(counted, "word binary, symbol int, count long")
    return found.groupBy("word").agg(F.first("symbol").alias("symbol"), F.sum("count").alias("count"))


def likelihoods(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text) that aren't ``held_out``, and score all.

    Returns doc_id, held_out, n_tokens and n_known (words with the end, and those among them
    that training has), train_tokens, base_score (log10 probability from smoothed word counts)
    and score (that of the recurrent model). Both models give an unseen word half a count.

    Null and empty texts consist of their end; repeated rows are scored alike; ``held_out``
    counts as false where it is null; other columns are left out. Without training rows the
    network keeps its first weights.
    """
    spark: SparkSession = docs.sparkSession
    folder = scratch_path(spark, "language-model")
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    word_counts(docs.filter("NOT held_out")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    top = [(bytes(word), symbol, count) for word, symbol, count in counts.orderBy(F.desc("count"), "word").limit(BROADCAST_WORDS).collect()]
    tokens, different = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    own = {word: place + 1 for place, word in enumerate([x[0] for x in top if x[0] != END][:FREQUENT])} | {END: 0}
    shared = dict.fromkeys(range(SYMBOLS), (0, 0))
    shared |= {symbol: (total, kinds) for symbol, total, kinds in counts.groupBy("symbol").agg(F.sum("count"), F.count("*")).collect()}
    for word, symbol, count in top:
        if word in own:
            shared[symbol] = shared[symbol][0] - count, shared[symbol][1] - 1
    base_size = np.log10(tokens + 0.5 * (different + 1))
    sizes = np.array([np.log10(shared[x][0] + 0.5 * (shared[x][1] + 1)) for x in range(SYMBOLS)])
    # By word: its symbol, and log10 of its smoothed count.
    known = spark.sparkContext.broadcast({word: (own.get(word, symbol), float(np.log10(count + 0.5))) for word, symbol, count in top})

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, row = known.value, TaskContext.get().partitionId() << 36
        unseen_end = (0, float(np.log10(0.5)))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, rows = batch.iloc[at : at + 1000], []
                for text in part["text"]:
                    found = words(text)
                    pairs = [table.get(x) for x in found]
                    rare = []
                    if None in pairs:
                        for place, pair in enumerate(pairs):
                            if pair is None:
                                if found[place] == END:
                                    pairs[place] = unseen_end
                                else:
                                    pairs[place] = ending(found[place]), 0.0
                                    rare.append(found[place])
                    symbols, logs = zip(*pairs, strict=True)
                    symbols, logs = np.array(symbols, np.uint16), np.array(logs)
                    common = symbols <= FREQUENT  # words that are symbols themselves
                    share = float(logs[~common].sum() - sizes[symbols[~common]].sum())
                    seen = len(found) - len(rare) - (END not in table)
                    rows.append((symbols.astype("<u2").tobytes(), rare, len(found), seen, float(logs.sum()) - len(found) * base_size, share))
                out = pd.DataFrame(rows, columns=["symbols", "rare", "n_tokens", "n_known", "base_score", "share"], index=part.index)
                out = pd.concat((part[["doc_id", "held_out"]], out), axis=1).assign(row=np.arange(row, row + len(part)))
                row += len(part)
                yield out

    kinds = "row long, doc_id long, held_out boolean, symbols binary, rare array<binary>, n_tokens long, n_known long, base_score double, share double"
    docs.mapInPandas(encoded, kinds).write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")

    totals = np.array([shared[x][0] for x in range(SYMBOLS)], float)
    for word, _, count in top:
        if word in own:
            totals[own[word]] = count
    weights = start_weights(totals)
    for turn in range(TURNS):
        part = documents.filter(~F.col("held_out") & (F.pmod(F.xxhash64("row"), F.lit(TURNS)) == turn))
        weights = train_turn(part, weights, rate=0.01 / (turn + 1))
    # Else the join could start the scoring anew when it changes its plan.
    scored = score(documents.drop("rare"), weights).checkpoint()

    rare = documents.select("row", F.explode("rare").alias("word")).join(counts.select("word", "count"), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("count").alias("rare_known"))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base_score") + logs).alias("base_score"), (F.col("symbol_score") + F.col("share") + logs).alias("score"),
    )
