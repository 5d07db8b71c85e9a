"""Token counts of documents under a unigram model of a fixed vocabulary.

A pre-token (a word with the mark of a word's beginning) is cut into the pieces
with the highest total score. The best score of each prefix follows from those
of its shorter prefixes, so the distinct pre-tokens of a batch are put in a
trie: each node is computed once for all pre-tokens that share it, and the node
where a pre-token ends gives its number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tokens import read_pieces, shared_prefixes, zipf_scores

CACHED_WORDS = 500_000
#: Score of one byte of a character that no piece holds.
BYTE_SCORE = -20.0


def pieces_per_word(words: Iterable[str], scores: dict[str, float], longest: int) -> dict[str, int]:
    """The number of tokens in the best segmentation of each distinct word (ties: fewer tokens)."""
    counts = {}
    best = [(0.0, 0)]
    for word, depth in shared_prefixes(words):
        del best[depth + 1 :]
        for end in range(depth + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            score, n = best[end - 1]
            top = (score + BYTE_SCORE * size, n - size)
            for start in range(max(0, end - longest), end):
                piece = scores.get(word[start:end])
                if piece is not None:
                    score, n = best[start]
                    if (score + piece, n - 1) > top:
                        top = (score + piece, n - 1)
            best.append(top)
        counts[word] = -best[len(word)][1]
    return counts


def token_counts(docs: DataFrame, piece_file: str) -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_tokens``) of each whole text.

    Words are separated by white space. Null and empty texts have no tokens.
    Characters outside the vocabulary count one token per UTF-8 byte.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(zipf_scores(read_pieces(piece_file)))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = vocabulary.value
        longest = max(map(len, scores), default=1)
        known: dict[str, int] = {}
        for frame in frames:
            words = [(text or "").split() for text in frame["text"]]
            new = {word for doc in words for word in doc}.difference(known)
            if len(known) + len(new) > CACHED_WORDS:
                new = {word for doc in words for word in doc}
                known = {}
            known.update((word[1:], n) for word, n in pieces_per_word(("\N{LOWER ONE EIGHTH BLOCK}" + w for w in new), scores, longest).items())
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "n_words": [len(doc) for doc in words],
                "n_tokens": [sum(map(known.__getitem__, doc)) for doc in words],
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInPandas(count, f"doc_id {kind}, n_words long, n_tokens long")
