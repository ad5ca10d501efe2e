"""How much of a text repeats itself: characters inside duplicated word n-grams and lines.

Texts are measured in blocks. Each word and each line of a block gets a 64-bit polynomial
hash from running sums over the bytes; word hashes are rolled into hashes of n-grams for
several n. An n-gram is duplicated when its hash occurs again in the same text, and every
character under a duplicated n-gram counts once, however many n-grams cover it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tidewater.llm.hashing import HashedTexts, blocks, mixed, running

#: Largest share of word characters under duplicated n-grams, by n.
NGRAM_LIMITS = {5: 0.30, 7: 0.25, 10: 0.20}

#: Largest share of word characters in lines that equal an earlier line.
LINE_LIMIT = 0.30

WINDOW = 5
SYMBOLS = b"#*$%&|<>"

REPETITION_TYPE = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_chars long, " + ", ".join(f"dup_{n}gram_chars long" for n in NGRAM_LIMITS) + ", base_failed boolean, kept boolean"
)

_SYMBOL = np.isin(np.arange(256), [*SYMBOLS])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts for each of the UTF-8 texts, hashed together."""
    count, block = len(texts), HashedTexts(texts)
    data, bounds, letters, owner = block.data, block.bounds, block.letters, block.owner

    def by_text(owners: np.ndarray, amounts: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owners, amounts, count).astype(np.int64)

    chars = letters[block.ends] - letters[block.starts]
    out = {"n_words": by_text(owner), "word_chars": np.diff(letters[bounds]), "n_symbols": np.diff(running(_SYMBOL[data])[bounds])}

    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    line_chars = letters[line_ends] - letters[line_starts]
    full = line_chars > 0
    line_starts, line_ends, line_chars = line_starts[full], line_ends[full], line_chars[full]
    line_owner = np.searchsorted(bounds, line_starts, "right") - 1
    keys = mixed(block.hashes(line_starts, line_ends) + line_owner.astype(np.uint64))
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    out["n_dup_lines"] = by_text(line_owner[~first])
    out["dup_line_chars"] = by_text(line_owner[~first], line_chars[~first])

    for n in sorted({WINDOW, *NGRAM_LIMITS}):
        at, rolled = block.ngrams(n)
        at = at[_repeated(mixed(rolled + owner[at].astype(np.uint64)))]
        cover = np.zeros(len(owner) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + n, -1)
        covered = np.cumsum(cover)[:-1] > 0
        if n == WINDOW:
            out["n_repeat_words"] = by_text(owner[covered])
        if n in NGRAM_LIMITS:
            out[f"dup_{n}gram_chars"] = by_text(owner[covered], chars[covered])
    return out


def repetition(docs: DataFrame) -> DataFrame:
    """One row of counts and a verdict for each row of ``docs`` (doc_id, text).

    ``base_failed`` marks texts of under ten words and texts with over a fifth of their words
    in repeated five-word windows. ``kept`` is false for them, and where a share of characters
    exceeds ``NGRAM_LIMITS`` or ``LINE_LIMIT``.

    Null and empty texts have no words and fail; repeated rows are measured once each; other
    columns are left out; an empty table gives no rows. Memory follows the longest text.
    """

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(x or "").encode() for x in batch["text"]]
            for at, end in blocks(texts):
                out = pd.DataFrame({"doc_id": batch["doc_id"].iloc[at:end].array} | measure(texts[at:end]))
                out["base_failed"] = (out["n_words"] < 10) | (100 * out["n_repeat_words"] > 20 * out["n_words"])
                out["kept"] = ~out["base_failed"] & (out["dup_line_chars"] <= LINE_LIMIT * out["word_chars"])
                for n, limit in NGRAM_LIMITS.items():
                    out["kept"] &= out[f"dup_{n}gram_chars"] <= limit * out["word_chars"]
                yield out

    return docs.select("doc_id", "text").mapInPandas(measured, REPETITION_TYPE)
