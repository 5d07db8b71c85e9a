"""Benchmark items inside documents, found by greedy string tiling.

Items and documents are compared as sequences of words without case and
punctuation. Karp-Rabin hashes of ``SEED_WORDS`` words, or of a shorter item's
words, join each document to the items it shares a seed with. For each such pair, tiling repeats two steps:
extend the seeds to the longest match of words not yet marked, and mark it on
both sides. The share of the item under tiles is its coverage. Tiles may come
in any order, so a passage whose parts were moved is found as well.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.common import small_side
from quire.session import materialized

SEED_WORDS = 5
BASE = np.uint64(0x100000001B3)
#: Bits of the filter that keeps most seeds without a counterpart from being shuffled.
FILTER_BITS = 24
CACHED_WORDS = 500_000
#: Keys of contaminated texts, at 32 bytes each, that every task may receive.
MOST_SHIPPED = 500_000
NOT_WORD = re.compile(r"[\W_]+")


class WordIds(dict):
    """A 64-bit number for each blank-separated token, from its letters and digits; 0 if it has none."""

    def __missing__(self, token: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        word = NOT_WORD.sub("", token.lower())
        self[token] = number = (xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) or 1) if word else 0
        return number


def words_of(text: str | None, ids: WordIds) -> np.ndarray:
    tokens = (text or "").split()
    words = np.fromiter(map(ids.__getitem__, tokens), dtype=np.uint64, count=len(tokens))
    return words[words != 0]


def seeds(words: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin hash of each ``size`` words."""
    n = max(0, len(words) - size + 1)
    rolled = words[:n].copy()
    for i in range(1, size):
        rolled = rolled * BASE + words[i : i + n]
    rolled ^= rolled >> np.uint64(31)
    return rolled.view(np.int64)


def slots(hashes: np.ndarray) -> np.ndarray:
    """The filter bit of each hash."""
    return (hashes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def tiles(pairs: Iterable[tuple[int, int]], size: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """(document word, item word, length) of the greedy tiles, from the places of equal seeds of ``size`` words."""
    diagonals: dict[int, list[int]] = {}
    for d, i in sorted(set(pairs)):
        diagonals.setdefault(d - i, []).append(d)
    heap = []
    for shift, starts in diagonals.items():
        begin = before = starts[0]
        for d in [*starts[1:], None]:
            if d != before + 1:
                heap.append((-(before - begin + size), begin, begin - shift))
                begin = d
            before = d
    heapq.heapify(heap)
    in_doc, in_item, found = set(), set(), []
    while heap:
        rank, d, i = heapq.heappop(heap)
        free = [k for k in range(-rank) if d + k not in in_doc and i + k not in in_item]
        if len(free) == -rank:
            found.append((d, i, -rank))
            in_doc.update(range(d, d - rank))
            in_item.update(range(i, i - rank))
            continue
        for part in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1):
            if len(part) >= size:
                heapq.heappush(heap, (-len(part), d + int(part[0]), i + int(part[0])))
    return found


def tiling(places: Column, item_words: Column) -> Column:
    """The number of tiles and of the item's words under them."""

    @F.pandas_udf("n_tiles int, n_tiled int")
    def tile(places: pd.Series, item_words: pd.Series) -> pd.DataFrame:
        found = [tiles(((p["at"], p["item_at"]) for p in pairs), min(n, SEED_WORDS)) for pairs, n in zip(places, item_words)]
        return pd.DataFrame({"n_tiles": [len(t) for t in found], "n_tiled": [sum(x[2] for x in t) for t in found]})

    return tile.asNondeterministic()(places, item_words)


def item_seeds(benchmark: DataFrame) -> DataFrame:
    """(``seed``, ``item_at``, ``item_id``, ``item_words``) of each item."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = WordIds()
        for frame in frames:
            for item, text in zip(frame["item_id"], frame["text"]):
                words = words_of(text, ids)
                if len(words):
                    found = seeds(words, min(len(words), SEED_WORDS))
                    yield pd.DataFrame({"seed": found, "item_at": np.arange(len(found), dtype=np.int32), "item_id": item, "item_words": len(words)})

    return benchmark.select("item_id", "text").mapInPandas(cut, f"seed long, item_at int, item_id {benchmark.schema['item_id'].dataType.simpleString()}, item_words int")


def seed_filter(items: DataFrame) -> np.ndarray:
    """A bit for each value of ``slots`` that an item's seed has; its size doesn't depend on the benchmark."""

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"slot": np.unique(slots(frame["seed"].to_numpy())).astype(np.int64)})

    words = items.select("seed").mapInPandas(mark, "slot long").groupBy((F.col("slot") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")
    )
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    for r in words.collect():
        bits[r["word"]] = r["bits"]
    return bits.view(np.uint64)


def item_coverage(docs: DataFrame, benchmark: DataFrame, least: float = 0.0) -> DataFrame:
    """(``doc_id``, ``item_id``, ``n_tiles``, ``n_tiled``, ``item_words``, ``coverage``, ``text_key``) of pairs with a common seed.

    An item of fewer than ``SEED_WORDS`` words is found where all its words
    follow one another. Null texts and texts without words share nothing.
    Items with equal seeds are found each. Pairs that can't reach the coverage
    ``least`` are left out before tiling. Documents are told apart by id and
    text: rows with both equal are one, rows that only share an id are not.
    Ids may be null. ``text_key`` is :func:`text_key` of the document.
    """
    items = materialized(item_seeds(benchmark))
    sizes = sorted({min(r["item_words"], SEED_WORDS) for r in items.select(F.least("item_words", F.lit(SEED_WORDS)).alias("item_words")).distinct().collect()})
    present = docs.sparkSession.sparkContext.broadcast(seed_filter(items))

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, bits = WordIds(), present.value
        for frame in frames:
            rows, places, hashes, widths = [], [], [], []
            for row, text in enumerate(frame["text"]):
                words = words_of(text, ids)
                for size in sizes:
                    found = seeds(words, size)
                    slot = slots(found)
                    at = np.flatnonzero((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
                    if len(at):
                        rows.append(np.full(len(at), row))
                        places.append(at)
                        hashes.append(found[at])
                        widths.append(np.full(len(at), size))
            if rows:
                found = frame[["doc_id", "text_key"]].iloc[np.concatenate(rows)]
                yield found.assign(at=np.concatenate(places), seed=np.concatenate(hashes), size=np.concatenate(widths))

    kind = docs.schema["doc_id"].dataType.simpleString()
    # as text, since pandas turns whole numbers into floats where some are null
    read = docs.select(F.col("doc_id").cast("string").alias("doc_id"), text_key().alias("text_key"), "text")
    found = read.mapInPandas(scan, "doc_id string, text_key string, at int, seed long, size int")
    shared = found.join(items.withColumn("size", F.least("item_words", F.lit(SEED_WORDS))), ["seed", "size"])
    pairs = shared.groupBy("doc_id", "text_key", "item_id", "item_words").agg(F.collect_list(F.struct("at", "item_at")).alias("places"))
    # each place in the item accounts for a seed's words at most
    reach = F.size(F.array_distinct("places.item_at")) * F.least("item_words", F.lit(SEED_WORDS))
    tiled = pairs.where(reach >= F.lit(least) * F.col("item_words")).withColumn("t", tiling(F.col("places"), F.col("item_words")))
    return tiled.select(
        F.col("doc_id").cast(kind).alias("doc_id"), "item_id", "t.n_tiles", "t.n_tiled", "item_words", (F.col("t.n_tiled") / F.col("item_words")).alias("coverage"), "text_key"
    )


def text_key() -> Column:
    """128 bits of a text, null for none."""
    return F.md5("text")


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """The rows of ``item_coverage`` with at least that coverage."""
    return item_coverage(docs, benchmark, coverage).where(F.col("coverage") >= coverage)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, columns unchanged, whatever their ids.

    Texts aren't shuffled as long as at most ``MOST_SHIPPED`` are contaminated.
    """
    bad = materialized(contaminated(docs, benchmark, coverage).select(F.col("text_key").alias("_bad")).distinct())
    return docs.join(small_side(bad, MOST_SHIPPED), text_key() == F.col("_bad"), "left_anti")
