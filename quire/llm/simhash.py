"""Near duplicates by SimHash fingerprints and the generalised pigeonhole rule.

Two fingerprints at most ``distance`` bits apart, cut into ``m`` groups of
bits, agree up to ``t_i`` bits in at least one group ``i`` whenever the
thresholds ``t_i`` sum to ``distance - m + 1`` (-1: the group is not
searched). Correlated bits share a group. The thresholds are those with the
least expected work: dynamic programming over the groups weighs the probes
that a threshold needs against the candidates expected from the bit
frequencies of all fingerprints. Every fingerprint probes the groups within
their thresholds, and each candidate pair is verified on all bits.
"""

from __future__ import annotations

import math
import uuid
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.components import component_roots, looked_up
from quire.session import materialized, shared_dir

BITS = 64
SEED = 42
SLICE = 1 << 16
#: Work of verifying one candidate pair, in probe rows.
CANDIDATE_COST = 0.5


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of one UTF-8 text, as a signed number; 0 without words.

    A bit is set if over half of the word shingles' XXH64 values have it.
    Only A-Z are lower-cased; shorter texts are one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), SLICE):
        part = hashes[i : i + SLICE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprints.asNondeterministic()(text.cast("binary"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many of them have bits ``i`` and ``j`` set, for all ``i``, ``j``."""

    def count(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch["fp"].to_numpy(dtype="<i8")
            for i in range(0, len(values), SLICE):
                bits = np.unpackbits(values[i : i + SLICE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                total += bits.T @ bits
                n += len(bits)
        yield pd.DataFrame({"n": [n], "both": [total.ravel()]})

    row = (
        prints.select("fp").mapInPandas(count, "n long, both array<double>")
        .select("n", F.posexplode("both").alias("at", "both"))
        .groupBy("at").agg(F.sum("n").alias("n"), F.sum("both").alias("both"))
        .collect()
    )
    both = np.zeros(BITS * BITS)
    for r in row:
        both[r["at"]] = r["both"]
    return (int(row[0]["n"]) if row else 0), both.reshape(BITS, BITS)


def correlated_groups(n: int, both: np.ndarray, m: int) -> list[list[int]]:
    """The bits in ``m`` groups of nearly equal size, each grown around bits that correlate most."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tie = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(tie, 0)
    left, groups = list(range(BITS)), []
    for k in range(m, 0, -1):
        group = [max(left, key=lambda b: (tie[b, left].max(), -b))]
        left.remove(group[0])
        while len(group) < math.ceil((len(left) + len(group)) / k):
            group.append(max(left, key=lambda b: (tie[b, group].mean(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def expected_work(n: int, p: np.ndarray, group: list[int], t: int) -> float:
    """Probe rows and weighted candidates of one group at threshold ``t``."""
    if t < 0:
        return 0.0
    differ = np.zeros(t + 1)
    differ[0] = 1.0
    for bit in group:
        d = 2 * p[bit] * (1 - p[bit])
        differ[1:] = differ[1:] * (1 - d) + differ[:-1] * d
        differ[0] *= 1 - d
    probes = sum(math.comb(len(group), k) for k in range(t + 1))
    return n * (1.0 + probes) + CANDIDATE_COST * differ.sum() * n * (n - 1) / 2


def search_plan(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The (bits, threshold) groups to search, over all group counts, with the least expected work."""
    p = np.diag(both) / max(n, 1)
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for m in range(1, distance + 2):
        groups = correlated_groups(n, both, m)
        # cheapest way for the groups so far to have thresholds with the sum s
        ways: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for group in groups:
            step: dict[int, tuple[float, tuple[int, ...]]] = {}
            work = {t: expected_work(n, p, group, t) for t in range(-1, distance + 1)}
            for s, (cost, chosen) in ways.items():
                for t, w in work.items():
                    if s + t not in step or cost + w < step[s + t][0]:
                        step[s + t] = (cost + w, (*chosen, t))
            ways = step
        cost, chosen = ways[distance - m + 1]
        if cost < best[0]:
            best = (cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0])
    return best[1]


def as_signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links_within(prints: DataFrame, distance: int) -> DataFrame:
    """(``a``, ``b``), ``a < b``: the pairs of distinct fingerprints ``fp`` at most ``distance`` bits apart.

    A pair may come once for each group in which it is found.
    """
    found = None
    for bits, t in search_plan(*bit_statistics(prints), distance):
        mask = F.lit(as_signed(bits))
        flips = [as_signed(c) for k in range(t + 1) for c in combinations(bits, k)]
        index = prints.select(F.col("fp").alias("a"), F.col("fp").bitwiseAND(mask).alias("key"))
        probes = prints.select(F.col("fp").alias("b"), F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
            "b", F.col("b").bitwiseAND(mask).bitwiseXOR(F.col("flip")).alias("key")
        )
        near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
        pairs = index.join(probes, (index["key"] == probes["key"]) & (F.col("a") < F.col("b")) & near).select("a", "b")
        found = pairs if found is None else found.unionByName(pairs)
    return found


def linked_prints(prints: DataFrame, member: Column, distance: int) -> DataFrame:
    """(``fp``, ``first``, ``root``) for every distinct fingerprint.

    ``first`` is the smallest ``member`` with that fingerprint. Fingerprints that
    links of at most ``distance`` bits connect share their ``root``.
    """
    distinct = materialized(prints.groupBy("fp").agg(F.min(member).alias("first")))
    roots = component_roots(links_within(distinct, distance))
    return materialized(distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root")))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(``doc_id``, ``fp``, ``component_id``) for every document.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest ``doc_id`` that links reach. Equal
    fingerprints are searched once. Texts without words (null, empty) have
    fingerprint 0 and are linked like any other. Documents without an id are
    linked too, but a ``component_id`` is null only if no document of the group
    has an id. Only ``doc_id`` and ``text`` are read.
    """
    prints = materialized(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")))
    # the component's smallest document may have another fingerprint than its root
    grouped = linked_prints(prints, F.col("doc_id"), distance)
    least = materialized(grouped.groupBy("root").agg(F.min("first").alias("least"), F.count("*").alias("n")).where("n > 1"))
    groups = looked_up(grouped, least, "root", "fp", "left").select("fp", F.coalesce("least", "first").alias("component_id"))
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, columns unchanged.

    It is the row with the smallest ``doc_id``, and of several rows with that id
    the first. A row without an id stays if no row of its group has one and it is
    the first of them. Rows are told apart by a number of their own, which a copy
    of ``docs`` in the shared folder fixes.
    """
    path = f"{shared_dir(docs.sparkSession)}/numbered-{uuid.uuid4().hex}"
    docs.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number"), fingerprint(F.col("text"), shingle).alias("fp")
    ).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    grouped = linked_prints(rows, F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "number"), distance)
    kept = grouped.groupBy("root").agg(F.min("first").alias("first")).select("first.number")
    return rows.join(kept, "number", "left_semi").select("row.*")
