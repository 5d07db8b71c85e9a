"""Quality rules whose cutoffs keep a promised share of good documents.

Each rule compares one statistic of a text with a cutoff. Half of the labelled
documents serve to learn the flagged word stems, the other half is the holdout on
which cutoffs from a fixed list are tested: from lenient to strict, a cutoff is accepted while an exact binomial test shows that it
rejects less than the allowed share of good documents. The first cutoff that
fails ends the sequence, so only rules and strata need a correction for
multiple tests (Bonferroni). With probability ``1 - delta``, no stratum then
loses more than ``max_false_rejection`` of its good documents to the rules.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.common import small_side
from quire.session import materialized

STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long,"
    " n_repeat_words long, n_capitals long, n_marks long, n_flagged long"
)
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Letters at the beginning of a word that stand for all its forms.
STEM = 4

SHARES = (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01)
#: Statistic of each rule and its cutoffs from lenient to strict; a text above the cutoff is rejected.
RULES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", SHARES),
    "capitals": ("n_capitals / greatest(word_chars, 1)", SHARES),
    "marks": ("n_marks / greatest(word_chars, 1)", SHARES),
    "duplicate_lines": ("n_dup_lines / greatest(n_lines, 1)", SHARES),
    "flagged_words": ("cast(n_flagged as double)", (8.0, 6.0, 5.0, 4.0, 3.0, 2.0, 1.0, 0.0)),
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    total = end = 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def text_statistics(text: bytes | None, flagged: frozenset[str] = frozenset()) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one UTF-8 text; words are runs without ASCII white space."""
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    found = len(flagged.intersection([w[:STEM] for w in text.decode("utf-8", "replace").lower().split()])) if flagged else 0
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        len(joined) - len(joined.translate(None, b"#*$%&|<>")),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(joined) - len(joined.translate(None, CAPITALS)),
        len(joined) - len(joined.translate(None, PUNCTUATION)),
        found,
    )


def statistics_column(text: Column, flagged: Iterable[str] = ()) -> Column:
    """A struct of the statistics of each whole text (null: an empty text)."""
    stems = frozenset(flagged)
    names = [field.split()[0] for field in STATISTICS.split(",")]

    @F.pandas_udf(STATISTICS)
    def statistics(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t, stems) for t in texts], columns=names)

    return statistics.asNondeterministic()(text.cast("binary"))


def fold(k: int) -> Column:
    """Half 0 or 1 of the labelled documents."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2)) == k


def flagged_stems(docs: DataFrame, labels: DataFrame, max_docs: int = 2_000, min_share: float = 0.03, ratio: float = 20.0) -> list[str]:
    """Word beginnings typical of documents labelled toxic.

    Learned from at most ``max_docs`` toxic and as many other documents of
    half 0, chosen by a hash of their id: those that at least
    ``min_share`` of the toxic ones hold and ``ratio`` times as large a
    share of them as of the others. Empty if no document is labelled toxic.
    """
    order = F.xxhash64("doc_id")
    chosen = [
        labels.where(fold(0) & (F.coalesce("toxic", F.lit(0)) == kind)).select("doc_id", F.lit(kind).alias("kind")).orderBy(order, "doc_id").limit(max_docs)
        for kind in (1, 0)
    ]
    sample = materialized(chosen[0].unionByName(chosen[1]))
    sizes = {r["kind"]: r["n"] for r in sample.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1):
        return []
    words = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "kind", F.explode(F.array_distinct(F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.substring(w, 1, STEM)))).alias("word")
    )
    counts = words.where(F.length("word") == STEM).groupBy("word").agg(
        F.count_if(F.col("kind") == 1).alias("toxic"), F.count_if(F.col("kind") == 0).alias("other")
    )
    found = counts.where(
        (F.col("toxic") >= max(5.0, min_share * sizes[1]))
        & (F.col("toxic") / sizes[1] >= ratio * (F.col("other") + 1) / (sizes.get(0, 0) + 1))
    )
    return sorted(r["word"] for r in found.select("word").collect())


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with ``n`` draws of probability ``p``, summed term by term."""
    if k >= n:
        return 1.0
    log_p, log_q = math.log(p), math.log1p(-p)
    base = math.lgamma(n + 1)
    return math.fsum(
        math.exp(base - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * log_p + (n - i) * log_q) for i in range(k + 1)
    )


def chosen_cutoff(grid: tuple[float, ...], good: list[int], bad: list[int], n_good: int, n_bad: int, risk: float, delta: float) -> float | None:
    """The cutoff that separates best among those shown to reject less than ``risk`` of the good documents.

    ``good`` and ``bad`` count the rejected documents at each cutoff. The
    first cutoff that can't be shown to be safe ends the search.
    """
    chosen, gain = None, 0.0
    for cutoff, k, caught in zip(grid, good, bad):
        if k >= risk * n_good or binomial_tail(k, n_good, risk) > delta:
            break
        if caught and caught / n_bad - k / n_good > gain:
            chosen, gain = cutoff, caught / n_bad - k / n_good
    return chosen


def fit_cutoffs(holdout: DataFrame, max_false_rejection: float = 0.05, delta: float = 0.05) -> DataFrame:
    """One row per stratum: ``stratum`` and a cutoff for each rule, null where none is proven safe.

    ``holdout`` holds ``stratum``, ``good`` (whether to keep the document) and
    the statistics. Strata too small to prove anything are pooled and share
    their cutoffs. The row with a null stratum has those of the whole holdout. They
    also serve small strata that prove nothing together, and are for strata that
    the holdout lacks. Only counts per stratum reach the driver.
    """
    exceeded = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), sum((F.expr(value) > cutoff).cast("int") for cutoff in grid).alias("n"))
        for rule, (value, grid) in RULES.items()
    ]))
    levels = holdout.select("stratum", "good", exceeded.alias("_e")).groupBy("stratum", "good", "_e.rule", "_e.n").count().collect()
    rows: dict[str, dict] = {}
    for r in levels:
        # a document above n cutoffs is rejected by the n strictest
        side = "good" if r["good"] else "bad"
        row = rows.setdefault(r["stratum"], {"stratum": r["stratum"], "n_good": 0, "n_bad": 0} | {f"{x}_{rule}": [0] * len(grid) for rule, (_, grid) in RULES.items() for x in ("good", "bad")})
        row[f"n_{side}"] += r["count"] if r["rule"] == next(iter(RULES)) else 0
        rejected = row[f"{side}_{r['rule']}"]
        for i in range(len(rejected) - r["n"], len(rejected)):
            rejected[i] += r["count"]
    rows = list(rows.values())
    # one more set of tests than strata, for the whole holdout
    risk, error = max_false_rejection / len(RULES), delta / ((len(rows) + 1) * len(RULES))
    # where even a cutoff that rejects no good document would prove nothing, strata are judged together
    small = [r for r in rows if binomial_tail(0, r["n_good"], risk) > error]
    alone = binomial_tail(0, sum(r["n_good"] for r in small), risk) <= error
    groups = [([r["stratum"]], [r]) for r in rows if r not in small]
    if small and alone:
        groups.append(([r["stratum"] for r in small], small))
    if rows:
        groups.append(([None, *([] if alone else [r["stratum"] for r in small])], rows))
    fitted = []
    for strata, group in groups:
        n_good, n_bad = sum(r["n_good"] for r in group), sum(r["n_bad"] for r in group)
        cutoffs = []
        for rule, (_, grid) in RULES.items():
            good, bad = ([sum(k) for k in zip(*(r[f"{side}_{rule}"] for r in group))] for side in ("good", "bad"))
            cutoffs.append(chosen_cutoff(grid, good, bad, n_good, n_bad, risk, error))
        fitted += [(stratum, *cutoffs) for stratum in strata]
    return holdout.sparkSession.createDataFrame(fitted, "stratum string, " + ", ".join(f"{rule} double" for rule in RULES))


def with_verdict(stats: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``stats`` with ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words in repeated
    windows. Strata without a row in ``cutoffs`` take the one with a null
    stratum; if that is missing too, they keep whatever passes the base rule.
    """
    pooled = cutoffs.where("stratum is null").first()
    limits = small_side(cutoffs.select(F.col("stratum"), F.struct(*RULES).alias("_limits")))
    found = F.col("_limits")
    if pooled:
        found = F.coalesce(found, F.struct(*[F.lit(pooled[rule]).cast("double").alias(rule) for rule in RULES]))
    failed = F.array_compact(F.array(*[
        F.when(F.expr(value) > found[rule], F.lit(rule)) for rule, (value, _) in RULES.items()
    ]))
    return (
        stats.join(limits, "stratum", "left")
        .withColumn("failed_rules", failed)
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_limits")
    )


def statistics_table(docs: DataFrame, flagged: Iterable[str]) -> DataFrame:
    """``doc_id``, ``stratum`` (the language; null: empty) and the statistics of each document."""
    return docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), statistics_column(F.col("text"), flagged).alias("_s")
    ).select("doc_id", "stratum", "_s.*")


def holdout_rows(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of half 1 of the labelled documents; ``good``: of quality and not toxic."""
    marked = labels.where(fold(1) & F.col("quality").isNotNull()).groupBy("doc_id").agg(
        F.min(F.expr("quality = 1 and coalesce(toxic, 0) = 0")).alias("good")
    )
    return stats.join(marked, "doc_id")


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``failed_rules`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` ``doc_id``,
    ``quality`` and ``toxic``. Other columns are ignored. Null and empty
    texts have no words and fail the base rule. Without labels only the base
    rule rejects.
    """
    stats = materialized(statistics_table(docs, flagged_stems(docs, labels)))
    return with_verdict(stats, fit_cutoffs(holdout_rows(stats, labels)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their columns unchanged.

    Texts are read twice, once for the cutoffs and once for the verdicts, and
    never shuffled.
    """
    flagged = flagged_stems(docs, labels)
    cutoffs = fit_cutoffs(holdout_rows(statistics_table(docs, flagged), labels))
    rows = docs.select(
        F.struct("*").alias("_row"), F.coalesce("lang", F.lit("")).alias("stratum"), statistics_column(F.col("text"), flagged).alias("_s")
    ).select("_row", "stratum", "_s.*")
    return with_verdict(rows, cutoffs).where("kept").select("_row.*")
