"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

import string
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Stretches a worker remembers before it forgets those not met since the last time.
_MEMORY = 400_000
# Marks that form no contraction and open no control token.
_MARKS = "".join(set(string.punctuation) - set("'<_"))


class _Letters(dict):
    """How the tokenizer spells letters beyond ASCII, one at a time."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({code: code for code in range(128)})
        self._split = tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = spelled = "".join(part for part, _ in self._split.pre_tokenize_str(chr(code)))
        return spelled


class WordTokenizer(dict):
    """Encodes texts with a tokenizer that never joins characters across white space.

    The dictionary maps a stretch of text without spaces or line feeds to its ids as bytes.
    Letters followed by plain punctuation are put together from two stretches, so a word costs
    one encoding whatever stands behind it. Anything else is encoded as it is.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_file(path)
        self._merges, self._letters = self._tokenizer.model, _Letters(self._tokenizer)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self._older: dict[str, bytes] = {}

    def _forget(self) -> None:
        if len(self) > _MEMORY:
            self._older = dict(self)
            self.clear()
            self[""] = b""

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many texts in one array, and the place where each text ends.

        Each distinct stretch is looked up once, however often the texts hold it.
        """
        self._forget()
        parts = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        stretches = parts.flatten().dictionary_encode()
        found = list(map(self._look_up, stretches.dictionary.to_numpy(zero_copy_only=False)))
        n = np.fromiter(map(len, found), np.int32, len(found)) // self.dtype.itemsize
        held = stretches.indices.to_numpy()
        size, begin = n[held], (np.cumsum(n, dtype=np.int32) - n)[held]
        ends = np.cumsum(size, dtype=np.int64)
        at = np.arange(size.sum(), dtype=np.int64) + np.repeat(begin - ends + size, size)
        ids = np.frombuffer(b"".join(found), self.dtype)[at]
        return ids, np.append(0, ends)[np.cumsum(pc.list_value_length(parts).to_numpy())]

    def _look_up(self, chunk: str) -> bytes:
        """The ids of a stretch; of letters with marks only the parts are remembered, which leaves room for words."""
        letters = chunk.rstrip(_MARKS)
        word = letters.lower()
        if word.isalpha() and (letters.isascii() or word == letters and word in self):
            return self[word] + self[chunk[len(letters):]] if word != chunk else self[word]
        return self[chunk] if word == chunk else self.get(chunk) or self._encode(chunk)

    def encode(self, text: str | None) -> np.ndarray:
        self._forget()
        return np.frombuffer(b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" "))), self.dtype)

    def __missing__(self, chunk: str) -> bytes:
        self[chunk] = ids = self._older.get(chunk) or self._encode(chunk)
        return ids

    def _encode(self, chunk: str) -> bytes:
        letters = chunk.rstrip(_MARKS)
        if not letters:
            return self._bytes([t.id for t in self._merges.tokenize(chunk)])
        lower = letters.lower()
        if not lower.isalpha() or not letters.isascii() and ("Σ" in letters or not unicodedata.is_normalized("NFC", letters)):
            return self._bytes(self._tokenizer.encode(chunk, add_special_tokens=False).ids)
        if lower != chunk:
            return self[lower] + self[chunk[len(letters):]]
        return self._bytes([t.id for t in self._merges.tokenize(chunk if chunk.isascii() else chunk.translate(self._letters))])

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker, kept between tasks with the words it has met."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def forget_words() -> None:
    """Free the tokenizers of this worker with their words, for steps that encode no more texts."""
    _loaded.clear()
