"""Token ids of texts, with every distinct word tokenised once per worker."""

from __future__ import annotations

import os
from itertools import chain, repeat

import numpy as np
from tokenizers import Tokenizer

MAX_WORDS = 2_000_000
MAX_BYTES = 256 << 20
_WORD_BYTES = 150  # what a word takes beside its characters
MARK = "\x01"


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts for tokenizers that never join characters across blanks.

    Starts anew once it holds the ids of ``max_words`` words or about
    ``MAX_BYTES``, so memory stays bounded however many and however long the
    distinct words of a corpus are.
    """

    def __init__(self, definition: str, max_words: int = MAX_WORDS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.max_words = max_words
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and each word's number of ids.

        Long texts are much faster than many short ones, so the words are
        joined with a control character between them, whose one id marks
        where they end. Words that hold that character go one by one.
        """
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        if len(mark) != 1 or MARK in "".join(words):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes
        lines = [f" {MARK} ".join([*words[i:i + 1000], ""]) for i in range(0, len(words), 1000)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate(found)
        ends = np.flatnonzero(ids == mark[0])
        return ids[ids != mark[0]], np.diff(ends, prepend=-1) - 1

    def _learn(self, words: list[str]) -> None:
        ids, sizes = self._encode_words(words)
        self.held += sum(map(len, words)) + _WORD_BYTES * len(words)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end there."""
        words = "\n".join(texts).replace("\n", " ").split(" ")
        if len(self.known) > self.max_words or self.held > MAX_BYTES:
            self._clear()
        numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        if len(unknown := np.flatnonzero(numbers < 0)):
            new = [words[i] for i in unknown.tolist()]
            self._learn(list(dict.fromkeys(new)))
            numbers[unknown] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends[:-1], sizes)]
        per_text = [text.count(" ") + text.count("\n") + 1 for text in texts]
        return ids, ends[np.concatenate([[0], np.cumsum(per_text)])]


_encoders: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition, kept between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]
