"""Token counts under a unigram tokenizer, with forward scores shared between words.

The best split of a word is found by dynamic programming over its characters.  The best score of a
prefix is the same for all words that begin with it, so new words are put in a trie and each trie node is
scored once.  The count at a word's last node is kept, and a text's count is the sum over its words.
"""

from __future__ import annotations

import os
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from paystar.llm.text_arrays import map_texts

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
_CACHED_WORDS = 500_000
_OUTPUTS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])


def piece_scores(path: str) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces, by Zipf's law from their ranks."""
    model = SentencePieceProcessor(model_file=path)
    kept = (k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)))
    pieces = sorted((model.id_to_piece(k) for k in kept), key=lambda piece: -model.get_score(model.piece_to_id(piece)))
    total = log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -log(rank) - total for rank, piece in enumerate(pieces, 1)}


class WordCounts(dict):
    """The number of tokens of each word that was counted."""

    def __init__(self, scores: dict[str, float]) -> None:
        # Every ending of a piece has an entry, so that the search for pieces that end at a place can stop early.
        endings = {piece[start:]: None for piece in scores for start in range(len(piece))}
        self.scores: dict[str, float | None] = endings | scores
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def learn(self, words: set[str]) -> None:
        """Count new words.  In sorted order they walk the trie depth first, so that the scores of
        a prefix shared with the word before are still at hand."""
        scores, before, best, counts = self.scores, "", [0.0], [0]
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, count = best[end - 1] + self.unknown, counts[end - 1] + 1
                for start in range(end - 1, -1, -1):
                    score = scores.get(word[start:end], False)
                    if score is False:
                        break
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, counts[start] + 1
                best.append(top)
                counts.append(count)
            self[word] = counts[-1]
            before = word

    def count(self, texts: list[str]) -> tuple[list[int], list[int]]:
        split = [[SPACE + word for word in text.split()] for text in texts]
        if len(self) > _CACHED_WORDS:
            self.clear()
        self.learn(set().union(*split) - self.keys())
        return [len(words) for words in split], [sum(map(self.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _word_counts(path: str) -> WordCounts:
    return WordCounts(piece_scores(path))


def count_tokens(rows: DataFrame, vocabulary: str, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``n_words`` and ``n_tokens`` of the whole text.

    Words stand between white space.  A character outside the vocabulary is a token of its own.  Null,
    empty and blank texts have none.
    """

    def run(column: pa.Array) -> dict[str, np.ndarray]:
        words, tokens = _word_counts(vocabulary).count([text or "" for text in column.to_pylist()])
        return {"n_words": words, "n_tokens": tokens}

    return map_texts(rows, text, keep, _OUTPUTS, run)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token count of every document, with the 32,000 pieces in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary, ["doc_id"])
