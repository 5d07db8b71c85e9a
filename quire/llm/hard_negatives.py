"""Hard negatives for contrastive training, from candidate lists that clusters of anchors share.

Anchors that point in similar directions form a cluster. By the triangle
inequality for angles, a candidate's angle to the cluster's centre, less the
widest angle of a member, bounds its inner product with every member. Each
task sorts its candidates by that bound once for a cluster. All members walk
this list together, and each stops where the bound can't reach its results any
more, so that nothing is missed.

Vectors are scaled and rounded down to integers, which makes scores exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quire.llm.ranking import best_of_frame, best_ranked
from quire.session import materialized

#: Anchors that one scan of the candidates serves; bounds what is sent to every task.
BLOCK_ANCHORS = 10_000
#: Fewest candidates worth a task of their own.
TASK_ROWS = 8_192
#: Candidates of a list that are scored at once.
STEP = 512
#: Room for rounding in the bounds, as a share of the product of two lengths.
SLACK = 1e-6
LONG = np.iinfo(np.int64)


@dataclass
class Search:
    """What a block of anchors looks for.

    Anchor ``i`` wants the ``k`` best candidates of each range
    ``low[i, j]`` to ``high[i, j]`` of scores; ``same`` says whether they have
    its label or another one.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    clusters: list[tuple[np.ndarray, np.ndarray, float]]
    low: np.ndarray
    high: np.ndarray
    same: bool
    k: int


def matrix(vectors: list, width: int, scale: int) -> np.ndarray:
    """Integers ``floor(scale * x)``, as doubles, in rows of ``width``; missing components are 0."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector[:width]
    return np.floor(out * scale)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows; those beyond 64 bits become the nearest 64-bit number."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1]) < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, LONG.min, LONG.max).astype(np.int64)


def angles(vectors: np.ndarray, lengths: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ centre / np.maximum(lengths, 1), -1, 1))


def clustered(vectors: np.ndarray, rounds: int = 5) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """(members, centre, widest angle) of about as many clusters as each has members, by k-means on directions."""
    lengths = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.maximum(lengths, 1)[:, None]
    n = math.isqrt(len(unit))
    centres = unit[np.linspace(0, len(unit) - 1, n).astype(int)]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    nearest = (unit @ centres.T).argmax(axis=1)
    groups = [(np.flatnonzero(nearest == c), centres[c]) for c in np.unique(nearest)]
    return [(members, centre, float(angles(vectors[members], lengths[members], centre).max())) for members, centre in groups]


def walked(search: Search, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, top: pd.DataFrame | None, least: np.ndarray) -> pd.DataFrame:
    """The best candidates for every anchor and range, out of ``top`` and the given ones.

    ``least`` holds the lowest score that still counts and is raised in place.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    reach = np.linalg.norm(search.vectors, axis=1)
    for members, centre, widest in search.clusters:
        bound = lengths * (np.cos(np.maximum(0, angles(vectors, lengths, centre) - widest)) + SLACK)
        order = np.argsort(-bound)
        for start in range(0, len(order), STEP):
            # a member goes on while the next bound reaches the least score of any of its ranges
            members = members[bound[order[start]] * reach[members] + 1 >= least[members].min(axis=1)]
            if not len(members):
                break
            some = order[start : start + STEP]
            scores = products(search.vectors[members], vectors[some])
            fits = (search.labels[members][:, None] == labels[some]) == search.same
            fits &= search.ids[members][:, None] != ids[some]
            found = [top]
            for j in range(least.shape[1]):
                m, c = np.nonzero(fits & (scores >= least[members, j][:, None]) & (scores <= search.high[members, j][:, None]))
                found.append(pd.DataFrame({"anchor": members[m], "want": j, "vec_id": ids[some[c]], "score": scores[m, c]}))
            if any(map(len, found[1:])):
                top = best_of_frame(pd.concat(found), ["anchor", "want"], "vec_id", search.k)
                full = top.groupby(["anchor", "want"])["score"].agg(["size", "min"]).query("size == @search.k").reset_index()
                least[full["anchor"], full["want"]] = np.maximum(least[full["anchor"], full["want"]], full["min"])
    return top


def best_candidates(vectors: DataFrame, search: Search, scale: int) -> DataFrame:
    """(``anchor``, ``want``, ``vec_id``, ``score``, ``rank``) for every range of every anchor, by number."""
    shared = vectors.sparkSession.sparkContext.broadcast(search)

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = shared.value
        top, least = None, search.low.copy()
        for frame in frames:
            rows = matrix(frame["embedding"].tolist(), search.vectors.shape[1], scale)
            top = walked(search, frame["vec_id"].to_numpy(), frame["label"].to_numpy(), rows, top, least)
        if top is not None:
            yield top

    found = vectors.mapInPandas(walk, "anchor int, want int, vec_id long, score long")
    return best_ranked(found, ["anchor", "want"], "vec_id", search.k)


def mined(vectors: DataFrame, anchors: list[Row], positives: int, negatives: int, band: tuple[int, int], scale: int) -> DataFrame:
    """``hard_negatives`` for the anchors of one block."""
    width = max(len(r["embedding"]) for r in anchors)
    own = matrix([r["embedding"] for r in anchors], width, scale)
    ids, labels = np.array([r["vec_id"] for r in anchors]), np.array([r["label"] for r in anchors])
    clusters = clustered(own)
    anything = np.full((len(anchors), 1), LONG.min), np.full((len(anchors), 1), LONG.max)
    near = best_candidates(vectors, Search(ids, labels, own, clusters, *anything, True, positives), scale).collect()

    # an empty range for positives that an anchor lacks
    low, high = np.full((len(anchors), positives), LONG.max), np.full((len(anchors), positives), LONG.min)
    for r in near:
        low[r["anchor"], r["rank"] - 1] = min(-(-band[0] * r["score"] // 100), LONG.max)
        high[r["anchor"], r["rank"] - 1] = band[1] * r["score"] // 100
    pairs = vectors.sparkSession.createDataFrame(
        [(r["anchor"], r["rank"] - 1, int(ids[r["anchor"]]), r["vec_id"], r["score"]) for r in near],
        "anchor int, want int, anchor_id long, positive_id long, positive_score long",
    )
    hard = best_candidates(vectors, Search(ids, labels, own, clusters, low, high, False, negatives), scale)
    return hard.join(F.broadcast(pairs), ["anchor", "want"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """(``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on them. The positives of an anchor are the ``positives`` other
    rows of its label with the highest inner product. For each of them the
    ``negatives`` best rows of other labels come back whose score is within
    ``band``, in percent of the positive's score. Equal scores are ordered by
    ``vec_id``.

    Rows with a null id or label, or with a null, NaN or infinite component,
    take no part. Components that a shorter vector lacks count as 0. Rows that
    repeat an id are candidates each, but never for an anchor of that id.
    """
    usable = "vec_id is not null and label is not null and embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label").where(usable)
    counts = vectors.agg(F.count("*").alias("rows"), F.count_if(F.expr(is_anchor)).alias("anchors")).first()
    candidates = vectors.coalesce(counts["rows"] // TASK_ROWS + 1)
    blocks = counts["anchors"] // BLOCK_ANCHORS + 1
    result = None
    for block in range(blocks):
        anchors = vectors.where(is_anchor).where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if anchors:
            part = mined(candidates, anchors, positives, negatives, band, scale)
            part = part if blocks == 1 else materialized(part)
            result = part if result is None else result.unionByName(part)
    kinds = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return vectors.sparkSession.createDataFrame([], kinds) if result is None else result
