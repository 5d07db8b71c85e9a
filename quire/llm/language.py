"""Language identification by unigram models summed over all segmentations.

Every language has its own probabilities for the pieces of one fixed
vocabulary. A word's probability in a language is the sum over all ways to cut
it into pieces, which the forward algorithm gives in one pass over its
prefixes; distinct words share the work through their trie. A text gets the
language under which its words are most probable together.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tokens import read_pieces, shared_prefixes, zipf_scores

UNKNOWN = "und"
#: Letters, and numbers that aren't digits, such as a half or a Roman eight.
LETTERS = re.compile(r"[^\W\d_]+")
#: Languages that one model can hold.
MOST_LANGUAGES = 10_000
#: Longer words are scored in parts of so many letters, which keeps their probability above zero.
PART = 24
#: Probability of a letter that isn't a piece of the vocabulary.
OTHER_LETTER = 1e-7
CACHED_WORDS = 300_000

Model = tuple[list[str], dict[str, tuple[float, ...]]]


def words_of(text: str | None) -> list[str]:
    """The runs of letters in lower case, with the mark of a word's beginning."""
    found = LETTERS.findall((text or "").lower())
    if not all(map(str.isalpha, found)):
        found = "".join(c if c.isalpha() else " " for c in " ".join(found)).split()
    return ["\N{LOWER ONE EIGHTH BLOCK}" + w[i : i + PART] for w in found for i in range(0, len(w), PART)]


def best_pieces(word: str, scores: dict[str, float], longest: int) -> list[str]:
    """The pieces of the word's most probable segmentation, without letters outside the vocabulary."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        best.append(max((best[s][0] + scores.get(word[s:end], -30.0 * (end - s)), s) for s in range(max(0, end - longest), end)))
    found, end = [], len(word)
    while end:
        start = best[end][1]
        found.append(word[start:end])
        end = start
    return [p for p in found if p in scores]


def train(docs: DataFrame, piece_file: str, docs_per_language: int = 2_000, smoothing: float = 5_000.0) -> Model:
    """Languages and piece probabilities from documents with ``text`` and non-null ``lang``.

    About ``docs_per_language`` documents of each language are read, chosen by
    a hash of their text. Their words are cut into the most probable pieces of
    the vocabulary; counts are smoothed with the language-neutral frequencies,
    weighing ``smoothing`` pieces. The driver receives one row per language
    and piece. More than ``MOST_LANGUAGES`` languages are an error.
    """
    pieces = read_pieces(piece_file)
    neutral = zipf_scores(pieces)
    docs = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} distinct values, too many for one model")
    if not sizes:
        return [], {}
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))]), F.col("lang"))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")
    vocabulary = docs.sparkSession.sparkContext.broadcast(neutral)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = vocabulary.value
        longest = max(map(len, scores))
        for frame in frames:
            words: dict[str, Counter] = {}
            for lang, text in zip(frame["lang"], frame["text"]):
                words.setdefault(lang, Counter()).update(words_of(text))
            for lang, counts in words.items():
                found: Counter = Counter()
                for word, n in counts.items():
                    for piece in best_pieces(word, scores, longest):
                        found[piece] += n
                yield pd.DataFrame({"lang": lang, "piece": list(found), "n": list(found.values())})

    rows = sample.mapInPandas(cut, "lang string, piece string, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    languages = sorted(sizes)
    counts = {lang: Counter() for lang in languages}
    for r in rows:
        counts[r["lang"]][r["piece"]] = r["n"]
    totals = [counts[lang].total() + smoothing for lang in languages]
    used = set().union(*counts.values())
    return languages, {
        p: tuple((counts[lang][p] + smoothing * math.exp(neutral[p])) / total for lang, total in zip(languages, totals)) for p in used
    }


def word_scores(words: Iterable[str], model: Model) -> dict[str, tuple[float, ...]]:
    """The log probability of each distinct word in each language, over all segmentations."""
    languages, pieces = model
    longest = max(map(len, pieces), default=1)
    scores = {}
    forward: list[tuple[float, ...]] = [(1.0,) * len(languages)]
    for word, depth in shared_prefixes(words):
        del forward[depth + 1 :]
        for end in range(depth + 1, len(word) + 1):
            total = [x * OTHER_LETTER for x in forward[end - 1]]
            for start in range(max(0, end - longest), end):
                p = pieces.get(word[start:end])
                if p is not None:
                    total = [t + a * b for t, a, b in zip(total, forward[start], p)]
            forward.append(tuple(total))
        scores[word] = tuple(map(math.log, forward[len(word)]))
    return scores


def predicted(docs: DataFrame, model: Model) -> DataFrame:
    """(``doc_id``, ``lang_pred``, ``score``) of each whole text.

    ``score`` is the language's share of the text's total probability. Texts
    without letters (null, empty) and all texts under a model without
    languages get ``und`` and 0. Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages = shared.value[0]
        known: dict[str, tuple[float, ...]] = {}
        for frame in frames:
            texts = [words_of(text) if languages else [] for text in frame["text"]]
            words = {word for text in texts for word in text}
            new = words.difference(known)
            if len(known) + len(new) > CACHED_WORDS:
                known, new = {}, words
            known.update(word_scores(new, shared.value))
            found = []
            for text in texts:
                if not text:
                    found.append((UNKNOWN, 0.0))
                    continue
                totals = list(map(math.fsum, zip(*map(known.__getitem__, text))))
                top = max(totals)
                found.append((languages[totals.index(top)], 1 / sum(math.exp(t - top) for t in totals)))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double")
