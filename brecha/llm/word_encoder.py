"""Encoding texts with a BPE tokenizer that drops white space, word by word.

No merge of such a tokenizer crosses white space, so a text's ids are its words' ids in a row.
Remembering words makes encoding several times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import filterfalse

import numpy as np
from tokenizers import Tokenizer

ID = np.dtype("<u4")
# Latin letters that lower-casing maps one to one, with ASCII marks after them: the letters and
# the marks are encoded apart.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-Þß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class WordEncoder:
    """Texts to ids as little-endian unsigned 32-bit integers.

    ``max_words`` bounds the memory for remembered words (a million take about 250 MB). At the
    bound, only words of the texts at hand stay, frequent ones among them; forgetting a word only
    costs encoding it again.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        suffix = self.tokenizer.model.end_of_word_suffix
        for piece, i in self.tokenizer.get_vocab().items():
            self.ends[i] = piece.endswith(suffix)
        self.words: dict[bytes, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=ID).tobytes()

    def _learn(self, new: set[bytes]) -> None:
        marked, unknown = [], set()
        for word in new:
            if m := PLAIN.fullmatch(text := word.decode()):
                letters = m[1].lower().encode()
                if letters != word:
                    marked.append((word, letters, m[2].encode()))
                if letters not in self.words:
                    unknown.add(letters)
            else:
                self.words[word] = self._encode(text)
        unknown = sorted(unknown)
        for i in range(0, len(unknown), 1000):
            some = unknown[i:i + 1000]
            data = self._encode(b" ".join(some).decode())
            ends, start = (np.flatnonzero(self.ends[np.frombuffer(data, dtype=ID)]) + 1) * ID.itemsize, 0
            for letters, end in zip(some, ends.tolist(), strict=True):
                self.words[letters] = data[start:end]
                start = end
        for word, letters, marks in marked:
            if marks and marks not in self.words:
                self.words[marks] = self._encode(marks.decode())
            self.words[word] = self.words[letters] + self.words[marks] if marks else self.words[letters]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.encode().split() for t in texts]  # bytes split at ASCII white space only
        new: set[bytes] = set()
        for words in split:
            new.update(filterfalse(self.words.__contains__, words))
        if len(self.words) + len(new) > self.max_words:
            self.words = {w: self.words[w] for w in set().union(*split) - new}
        self._learn(new)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker and vocabulary file."""
    return WordEncoder(path)
