"""Token ids of whole texts, computed once per distinct word.

The word-level BPE tokenizer drops white space and never merges across it, so the
ids of a text are the ids of its space-separated chunks, one after the other.
Natural text repeats its words; each task therefore encodes a word once, many words
per tokenizer call, and joins the stored ids.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np

from sensorflow.llm.remembered import remembered

PUNCTUATION = frozenset(".,;:!?|")


class WordIds:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str, stored: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.last = np.zeros(size, bool)
        self.last[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.stored = stored

    def _each(self, chunks: Sequence[str]) -> None:
        for c, e in zip(chunks, self.tokenizer.encode_batch(chunks, add_special_tokens=False), strict=True):
            self.known[c] = np.array(e.ids, "<u4").tobytes()

    def _words(self, words: Sequence[str]) -> None:
        """Words of letters only: each gives one run of ids, closed by a word-end token."""
        for at in range(0, len(words), 2000):
            part = words[at : at + 2000]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, "<u4")
            ends = (np.flatnonzero(self.last[ids]) + 1) * 4
            if len(ends) != len(part) or ends[-1] != 4 * len(ids):
                self._each(part)
                continue
            raw, start = ids.tobytes(), 0
            for w, end in zip(part, ends.tolist(), strict=True):
                self.known[w] = raw[start:end]
                start = end

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.stored:
            self.known = {"": b""}
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(self.known)
        letters, closed, other = set(), [], []
        for c in new:
            if c.isalpha() and c.lower().isalpha():
                letters.add(c)
            elif c[-1] in PUNCTUATION and c[:-1].isalpha() and c[:-1].lower().isalpha():
                closed.append(c)
            else:
                other.append(c)
        letters.update(w for c in closed if (w := c[:-1]) not in self.known)
        self._words(list(letters))
        self._each([*other, *PUNCTUATION])
        known = self.known
        for c in closed:
            known[c] = known[c[:-1]] + known[c[-1]]
        return [b"".join(map(known.__getitem__, chunks)) for chunks in split]


def word_ids(path: str) -> WordIds:
    """The encoder of a Python worker; its stored words serve later tasks too."""
    return remembered(WordIds, path)
