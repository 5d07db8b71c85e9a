"""Ranked lexical search for many items at once, with their common terms scored once.

A document's score for an item is a sum over the item's terms, so items that
share terms share parts of their sums. The plan of a block of items is a graph:
terms that occur in the same items form one leaf, and pairs of neighbouring
nodes that several items hold are joined into a new node, until none is left.
Each task adds up the nodes for a slice of documents, every node once, and the
items' scores are sums of few nodes.

Scores are integers, so they don't depend on the order of summation.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.ranking import best_of_frame, best_ranked
from quire.session import materialized

#: Bytes of item text that one scan of the documents answers; bounds what is sent to every task.
BLOCK_BYTES = 1 << 20
#: Cells of the accumulators of one slice of documents.
SLICE_CELLS = 4_000_000
#: ASCII letters and digits in lower case; other ASCII characters part terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased."""
    return (text or b"").translate(TERM_BYTES).split(b" ")


@dataclass
class Plan:
    """How a block of items is scored."""

    items: list
    #: Number and leaf of each term.
    terms: dict[bytes, int]
    leaf: np.ndarray
    n_leaves: int
    #: The two nodes that each further node adds up, and the nodes of each item.
    joins: list[tuple[int, int]]
    parts: list[list[int]]


def sharing_plan(items: dict[object, set[bytes]]) -> Plan:
    """The sharing graph of items, given with their terms."""
    holders: dict[bytes, list[int]] = {}
    for k, terms in enumerate(items.values()):
        for term in sorted(terms):
            holders.setdefault(term, []).append(k)
    leaves: dict[tuple[int, ...], int] = {}
    leaf = [leaves.setdefault(tuple(h), len(leaves)) for h in holders.values()]
    parts: list[list[int]] = [[] for _ in items]
    # widely shared leaves come first, so that common sets are neighbours
    for group, node in sorted(leaves.items(), key=lambda x: (-len(x[0]), x[0])):
        for k in group:
            parts[k].append(node)
    joins: list[tuple[int, int]] = []
    while True:
        pairs = Counter(pair for nodes in parts for pair in zip(nodes, nodes[1:]))
        shared = {pair for pair, n in pairs.items() if n > 1}
        if not shared:
            return Plan(list(items), {t: i for i, t in enumerate(holders)}, np.array(leaf, dtype=np.int64), len(leaves), joins, parts)
        made: dict[tuple[int, int], int] = {}
        for k, nodes in enumerate(parts):
            merged, i = [], 0
            while i < len(nodes):
                pair = tuple(nodes[i : i + 2])
                # the more common of two overlapping pairs is joined
                if pair in shared and pairs[pair] >= pairs[tuple(nodes[i + 1 : i + 3])]:
                    if pair not in made:
                        made[pair] = len(leaves) + len(joins)
                        joins.append(pair)
                    merged.append(made[pair])
                    i += 2
                else:
                    merged.append(nodes[i])
                    i += 1
            parts[k] = merged


def term_statistics(docs: DataFrame, plan: Plan) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of the plan."""
    known = docs.sparkSession.sparkContext.broadcast(plan.terms)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = known.value
        found, n_docs, n_terms = np.zeros(len(terms), dtype=np.int64), 0, 0
        for frame in frames:
            for text in frame["text"]:
                words = terms_of(text)
                n = len(words) - words.count(b"")
                n_docs, n_terms = n_docs + (n > 0), n_terms + n
                found[[terms[w] for w in terms.keys() & set(words)]] += 1
        yield pd.DataFrame({"term": np.arange(-2, len(terms)), "n": np.concatenate([[n_docs, n_terms], found])})

    rows = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    n = {r["term"]: r["n"] for r in rows}
    return n.get(-2, 0), n.get(-1, 0), np.array([n.get(t, 0) for t in range(len(plan.terms))], dtype=np.int64)


def scores(plan: Plan, weights: np.ndarray, at: np.ndarray, terms: np.ndarray, values: np.ndarray, n_docs: int) -> np.ndarray:
    """The score of each item (row) for each document of a slice (column).

    ``values[i]`` is what term ``terms[i]`` adds, unweighted, to document ``at[i]``.
    """
    nodes = np.zeros((plan.n_leaves + len(plan.joins), n_docs), dtype=np.int64)
    np.add.at(nodes.reshape(-1), plan.leaf[terms] * n_docs + at, values * weights[terms])
    for k, (a, b) in enumerate(plan.joins, plan.n_leaves):
        np.add(nodes[a], nodes[b], out=nodes[k])
    return np.stack([nodes[parts].sum(axis=0) for parts in plan.parts])


def searched(docs: DataFrame, plan: Plan, k: int) -> DataFrame:
    """(``item``, ``doc_id``, ``score``): each item of the plan, by number, with its ``k`` best documents of every task."""
    n_docs, n_terms, held = term_statistics(docs, plan)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], dtype=np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((plan, weights))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan, weights = shared.value
        size = max(1, SLICE_CELLS // (plan.n_leaves + len(plan.joins) + len(plan.parts)))
        top, least = None, np.ones(len(plan.parts), dtype=np.int64)
        for frame in frames:
            for start in range(0, len(frame), size):
                part = frame.iloc[start : start + size]
                at, terms, times, damping = [], [], [], []
                for i, text in enumerate(part["text"]):
                    words = terms_of(text)
                    counts = Counter(words)
                    mine = counts.keys() & plan.terms.keys()
                    at.append(np.full(len(mine), i))
                    terms.extend(map(plan.terms.__getitem__, mine))
                    times.extend(map(counts.__getitem__, mine))
                    damping.append(10 + 90 * (len(words) - counts[b""]) * n_docs // max(1, n_terms))
                at, tf = np.concatenate(at), np.array(times, dtype=np.int64)
                values = 1_000_000_000 * tf // (1000 * tf + 8 * np.array(damping, dtype=np.int64)[at])
                found = scores(plan, weights, at, np.array(terms, dtype=np.int64), values, len(part))
                item, doc = np.nonzero(found >= least[:, None])
                new = pd.DataFrame({"item": item, "doc_id": part["doc_id"].to_numpy()[doc], "score": found[item, doc]})
                top = best_of_frame(pd.concat([top, new]), ["item"], "doc_id", k)
                full = top.groupby("item")["score"].agg(["size", "min"])
                full = full[full["size"] == k]
                least[full.index] = full["min"]
        if top is not None:
            yield top

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        search, f"item int, doc_id {kind}, score long"
    )


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(``item_id``, ``rank``, ``doc_id``, ``score``): the ``k`` best documents of each item, with a score above 0.

    Rows of ``items`` with the same id make up one item, as do those without
    an id. Items and documents without terms (null, empty) have no rows.
    Documents without an id count in the statistics but aren't returned;
    repeated rows of a document are ranked each. Equal scores are ordered by
    ``doc_id``. Only the id and text columns are read.
    """
    texts = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    kinds = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    spark, result = docs.sparkSession, None
    for block in range(blocks):
        terms: dict[object, set[bytes]] = {}
        for r in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms.setdefault(r["item_id"], set()).update(terms_of(r["text"]))
        terms = {item: found for item, words in terms.items() if (found := words - {b""})}
        if not terms:
            continue
        plan = sharing_plan(terms)
        ids = F.broadcast(spark.createDataFrame(list(enumerate(plan.items)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}"))
        part = best_ranked(searched(docs, plan, k), ["item"], "doc_id", k).join(ids, "item").select("item_id", "rank", "doc_id", "score")
        part = part if blocks == 1 else materialized(part)
        result = part if result is None else result.unionByName(part)
    return spark.createDataFrame([], kinds) if result is None else result
