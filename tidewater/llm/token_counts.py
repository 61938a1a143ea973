"""Count a unigram tokenizer's tokens without producing them.

The best segmentation of a word's first letters serves every word that begins
with them. So the distinct words of a batch form a trie, walked in sorted
order: each step computes the forward scores of one more letter, and the end of
a word stores its token count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.tables import texts_of
from tidewater.sources.tables import Tables

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
MAX_WORDS = 1_000_000


def load_pieces(path: str) -> dict[str, float]:
    """Log-probability of each piece of a vocabulary file.

    The file ranks its pieces by frequency, so by Zipf's law the piece of rank r
    has a probability in proportion to 1 / (r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    plain.sort(key=lambda i: -model.get_score(i))
    norm = np.log(sum(1 / (r + 1) for r in range(len(plain))))
    return {model.id_to_piece(i): float(-np.log(r + 1) - norm) for r, i in enumerate(plain)}


class UnigramCounter:
    """Token counts of words under a unigram model.

    A character that no piece covers costs more than any piece and counts as
    its UTF-8 bytes, one token each. Of segmentations with equal scores the one
    whose last piece is longest wins.
    """

    def __init__(self, pieces: dict[str, float], max_words: int = MAX_WORDS):
        # Also every ending of a piece, so a search for pieces that end at a
        # letter stops as soon as no longer one can.
        self.endings: dict[str, float] = {}
        for piece in pieces:
            for start in range(1, len(piece)):
                self.endings[piece[start:]] = -np.inf
        self.endings.update(pieces)
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        self.max_words = max_words
        self.known: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Count the tokens of new words, sharing the work on equal beginnings."""
        new = sorted(words - self.known.keys())
        if len(self.known) + len(new) > self.max_words:
            self.known, new = {}, sorted(words)
        find, unknown, last = self.endings.get, self.unknown, ""
        best, tokens = [0.0], [0]
        for word in new:
            spaced = SPACE + word
            shared = len(os.path.commonprefix((last, spaced)))
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(spaced) + 1):
                start = end - 1
                top, count = best[start] + unknown, tokens[start] + len(spaced[start].encode("utf-8", "replace"))
                while start >= 0 and (score := find(spaced[start:end])) is not None:
                    if (total := best[start] + score) >= top:
                        top, count = total, tokens[start] + 1
                    start -= 1
                best.append(top)
                tokens.append(count)
            self.known[word] = tokens[-1]
            last = spaced

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """(words, tokens) of each text; words are what blanks separate."""
        split = [text.split() for text in texts]
        self.learn(set(chain.from_iterable(split)))
        return [(len(words), sum(map(self.known.__getitem__, words))) for words in split]


_counters: dict[int, UnigramCounter] = {}


def _counter(key: int, pieces: dict[str, float]) -> UnigramCounter:
    if key not in _counters:
        _counters.clear()
        _counters[key] = UnigramCounter(pieces)
    return _counters[key]


def token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Per row ``doc_id``, ``n_words`` and ``n_tokens``; 0 for NULL, empty and blank texts."""
    shared, key = docs.sparkSession.sparkContext.broadcast(pieces), hash(frozenset(pieces.items()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(key, shared.value).count
        for batch in batches:
            counts = []
            for start in range(0, batch.num_rows, 1000):
                counts += count(batch.column("text").slice(start, 1000).to_pylist())
            words, tokens = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])
    return texts_of(docs).mapInArrow(scan, "doc_id long, n_words long, n_tokens long")


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram token count of every document."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return token_counts(Tables(spark, tables_dir).documents, pieces)
