"""Token ids of whole texts, encoded word by word with a cache.

Natural text repeats its words, and byte-pair encoders never merge across the borders
between words. A text is therefore cut where the encoder would cut it anyway, each
different piece is encoded once, and the ids are joined. The result equals
``Tokenizer.encode(text, add_special_tokens=False).ids``.
"""

from __future__ import annotations

import os
import re
import unicodedata

import numpy as np

#: White space beyond ASCII. Texts that hold any are encoded whole.
WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

#: A run of white space gives its last blank to the word after it.
SPACED_PIECE = re.compile(rb" ?[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+(?![^\x20\x09-\x0D])|[\x20\x09-\x0D]")

#: A blank or none, letters, and marks or digits in ASCII.
SPELLED = re.compile(r"( ?)([^\W\d_]+)((?:[\x21-\x40\x5B-\x60\x7B-\x7E][\x21-\x7E]*)?)")

#: Cached pieces of a Python worker; the cache starts anew beyond them.
CACHED_PIECES = 500_000


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {byte: chr(byte) for byte in printable}
    others = [byte for byte in range(256) if byte not in letters]
    return letters | {byte: chr(256 + place) for place, byte in enumerate(others)}


class PieceEncoder(dict):
    """Encodes texts to ids of at most 16 bits with one of the byte-level vocabularies.

    As a dictionary it maps the pieces met so far to their ids. With ``plain``, the strings
    of special tokens inside texts are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path} has ids of more than 16 bits")
        #: Such vocabularies lower-case words and drop the space between them.
        self.lowers = self.tokenizer.normalizer is not None
        self.tokenizer.encode_special_tokens = plain
        #: Strings that are tokens of their own; the encoder parts a text there before anything else.
        self.controls = [] if plain else [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.letters = byte_letters()

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        text = piece.decode()
        ids = self[piece] = self._spelled(text) or self._whole(text)
        return ids

    def _spelled(self, text: str) -> bytes | None:
        """Ids of a word, perhaps with a blank before and marks behind; None: of another form.

        Encoders cut between letters and marks, so both are looked up on their own.
        """
        found = SPELLED.fullmatch(text)
        if not found:
            return None
        blank, word, marks = found.groups()
        if self.lowers:
            word = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).lower()
        if not word.isalpha() or self.lowers and ("Σ" in text or "ς" in word):  # whose small form depends on its place
            return None
        word = blank + word
        if word != text:
            return self[word.encode()] + (self[marks.encode()] if marks else b"")
        if blank or not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return np.array([token.id for token in self.model.tokenize(word)], "<u2").tobytes()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 16-bit integers; a null text has none."""
        if not text:
            return b""
        if any(x in text for x in self.controls):
            return self._whole(text)
        if self.lowers:
            return b"".join(map(self.__getitem__, text.encode().split()))
        if not text.isascii() and WIDE_SPACE.search(text):
            return self._whole(text)
        return b"".join(map(self.__getitem__, SPACED_PIECE.findall(text.encode())))


_ENCODERS: dict[tuple[str, bool], PieceEncoder] = {}


def encoder(path: str, plain: bool = False) -> PieceEncoder:
    """The worker's encoder for a vocabulary file, kept from task to task."""
    if (path, plain) not in _ENCODERS:
        _ENCODERS[path, plain] = PieceEncoder(path, plain)
    return _ENCODERS[path, plain]


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR. Every node needs the file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
