"""Packing of documents into sequences of a fixed number of tokens.

Documents of equal length are interchangeable, so the problem that a genetic
algorithm solves is the table of lengths and their counts, whose size doesn't
depend on the corpus. A solution is a set of bin patterns, each a list of
lengths with the number of bins filled that way. The grouping genetic
algorithm crosses two solutions by injecting whole well-filled bins of one into
the other, removing the bins that now use a document twice, and placing what
they displaced where it fits best. Populations evolve as islands in Spark
tasks; after each epoch, the best of an island also move to the next one.
Documents are then matched to the slots of the best solution by their rank
among those of their length.
"""

from __future__ import annotations

import bisect
import json
import random
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tokens import bpe_encoder, read_ranks
from quire.session import materialized

Pattern = tuple[int, ...]
Solution = dict[Pattern, int]

ISLANDS = 6
EPOCHS = 2
GENERATIONS = 40
POPULATION = 6
#: Pieces of one length that are ranked together, about.
RANKED_TOGETHER = 50_000


def best_fit(items: dict[int, int], capacity: int, bins: Solution | None = None) -> Solution:
    """Place ``items`` (length: count), longest first, each in the fullest of the ``bins`` with room for it."""
    done: Solution = Counter()
    open_: dict[int, Solution] = {}
    for pattern, count in (bins or {}).items():
        open_.setdefault(capacity - sum(pattern), Counter())[pattern] += count
    done.update(open_.pop(0, {}))
    rooms = sorted(open_)

    def add(room: int, pattern: Pattern, count: int) -> None:
        if not room:
            done[pattern] += count
        elif count:
            if room not in open_:
                open_[room] = Counter()
                bisect.insort(rooms, room)
            open_[room][pattern] += count

    for size in sorted(items, reverse=True):
        left = items[size]
        while left:
            at = bisect.bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                pattern, count = open_[room].popitem()
                if not open_[room]:
                    del open_[room], rooms[at]
                each = min(room // size, left)
                used = min(count, left // each)
            else:
                room, pattern = capacity, ()
                each = min(room // size, left)
                count = used = left // each
            add(room, pattern, count - used)
            add(room - each * size, (*pattern, *[size] * each), used)
            left -= each * used
    for patterns in open_.values():
        done.update(patterns)
    return dict(done)


def exact_fit(items: dict[int, int], capacity: int, bins: Solution, rng: random.Random) -> Solution:
    """Like ``best_fit``, but a bin takes one or any two documents that fill it exactly, if there are such."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for size, count in items.items():
        left[size] = count
    done: Solution = Counter()

    def choice(room: int) -> tuple[int, ...]:
        if left[room]:
            return (room,)
        longer = np.arange(room - 1, (room - 1) // 2, -1)
        both = longer[(left[longer] > 0) & (left[room - longer] > (longer == room - longer))]
        if len(both):
            size = int(both[rng.randrange(len(both))])
            return size, room - size
        fits = np.flatnonzero(left[: room + 1])
        return (int(fits[-1]),) if len(fits) else ()

    def fill(pattern: Pattern, count: int) -> None:
        todo = [(pattern, count)]
        while todo:
            pattern, count = todo.pop()
            room = capacity - sum(pattern)
            sizes = choice(room) if room else ()
            if not sizes:
                done[pattern] += count
                continue
            used = min(count, *(int(left[x]) // sizes.count(x) for x in sizes))
            if used < count:
                todo.append((pattern, count - used))
            for x in sizes:
                left[x] -= used
            todo.append(((*pattern, *sizes), used))

    for pattern, count in sorted(bins.items(), key=lambda x: (-sum(x[0]), x[0])):
        fill(pattern, count)
    for size in range(capacity, 0, -1):
        while left[size]:
            count, left[size] = int(left[size]), 0
            # documents over half the capacity each need a bin, shorter ones share
            share = 1 if 2 * size > capacity else capacity // size
            left[size] = count - -(-count // share)
            fill((size,), -(-count // share))
    return dict(done)


def cost(solution: Solution, capacity: int) -> tuple[int, float]:
    """The number of bins, then how evenly they are filled: uneven is better, as it leaves room in one place."""
    return sum(solution.values()), -sum(n * (sum(p) / capacity) ** 2 for p, n in solution.items())


def crossed(a: Solution, b: Solution, items: dict[int, int], capacity: int, rng: random.Random) -> Solution:
    """``a`` with well-filled bins of ``b`` injected, clashing bins removed and displaced documents best-fitted."""
    free = Counter(items)
    child: Solution = Counter()

    def take(pattern: Pattern, count: int) -> None:
        need = Counter(pattern)
        count = min(count, *(free[size] // n for size, n in need.items()))
        if count > 0:
            child[pattern] += count
            for size, n in need.items():
                free[size] -= n * count

    full = [p for p in b if sum(p) == capacity]
    for pattern in rng.sample(full, len(full) // 2):
        take(pattern, b[pattern])
    # of the receiving solution, the emptiest bins are dissolved as well
    for pattern in sorted(a, key=lambda p: (-sum(p), rng.random())):
        if sum(pattern) >= capacity * rng.uniform(0.9, 1.0):
            take(pattern, a[pattern])
    displaced = {size: n for size, n in free.items() if n}
    return exact_fit(displaced, capacity, child, rng) if rng.random() < 0.5 else best_fit(displaced, capacity, child)


def evolve(solutions: list[Solution], items: dict[int, int], capacity: int, seed: int) -> list[Solution]:
    """The population after ``GENERATIONS``, best first."""
    rng = random.Random(seed)
    bound = -(-sum(size * n for size, n in items.items()) // capacity)
    people = sorted(solutions, key=lambda s: cost(s, capacity))
    while len(people) < POPULATION:
        people.append(exact_fit(items, capacity, {}, rng))
    people.sort(key=lambda s: cost(s, capacity))
    for _ in range(GENERATIONS):
        if cost(people[0], capacity)[0] == bound:
            break
        pairs = [rng.sample(people, 2) for _ in range(POPULATION // 2)]
        people = sorted(people + [crossed(a, b, items, capacity, rng) for a, b in pairs], key=lambda s: cost(s, capacity))[:POPULATION]
    return people


def _to_text(solution: Solution) -> str:
    return json.dumps([[list(p), n] for p, n in solution.items()])


def _from_text(text: str) -> Solution:
    return {tuple(p): n for p, n in json.loads(text)}


def best_packing(spark: SparkSession, items: dict[int, int], capacity: int, seed: int = 0) -> Solution:
    """The fewest bins that the islands find for ``items`` (length: count)."""
    if not items:
        return {}
    start = _to_text(best_fit(items, capacity))
    state = spark.range(ISLANDS).select(F.col("id").alias("island"), F.lit(start).alias("solution"))

    def epoch_of(epoch: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def evolved(group: pd.DataFrame) -> pd.DataFrame:
            island = int(group["island"].iloc[0])
            people = evolve([_from_text(s) for s in sorted(set(group["solution"]))], items, capacity, seed + epoch * ISLANDS + island)
            placed = [(island, s) for s in people[:3]] + [((island + 1) % ISLANDS, people[0])]
            return pd.DataFrame([(i, _to_text(s), cost(s, capacity)[0]) for i, s in placed], columns=["island", "solution", "bins"])

        return evolved

    for epoch in range(EPOCHS):
        state = materialized(state.groupBy("island").applyInPandas(epoch_of(epoch), "island long, solution string, bins long"))
    return _from_text(state.orderBy("bins", "solution").first()["solution"])


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each sequence is filled from 0 without gaps.

    ``pieces`` holds ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``)
    and is read several times, so it should be materialized. Columns named
    like the new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    solution = best_packing(pieces.sparkSession, counts, capacity)

    # slots of each length in order: from the rank on, in consecutive sequences at one offset
    taken: dict[int, int] = Counter()
    slots, sequence = [], 0
    for pattern, count in solution.items():
        offset = 0
        for size in pattern:
            slots.append((size, taken[size], sequence, offset))
            taken[size] += count
            offset += size
        sequence += count
    size, rank, first, offset = np.array(sorted(slots) or np.zeros((0, 4)), dtype=np.int64).T
    key = (size << 44) | rank
    plan = pieces.sparkSession.sparkContext.broadcast((key, rank, first, offset))

    groups = max(64, max(counts.values(), default=0) // RANKED_TOGETHER)
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    rows = pieces.withColumn("_group", group)
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("length", "_group").count().select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    inside = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    ranked = rows.withColumn("_rank", inside - 1).join(bases, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_base"))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank_: pd.Series) -> pd.DataFrame:
        key, rank, first, offset = plan.value
        at = np.searchsorted(key, (length.to_numpy(np.int64) << 44) | rank_.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": first[at] + rank_ - rank[at], "offset": offset[at]})

    placed = ranked.withColumn("_slot", slot.asNondeterministic()("length", "_rank"))
    return placed.select(*pieces.columns, "_slot.sequence_id", "_slot.offset")


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """(``doc_id``, ``piece``, ``start``, ``length``, ``ids``): each document's token ids and ``end``, cut where too long.

    Only documents of more than ``capacity`` tokens are cut, into pieces of
    that many, of which the first may be shorter. ``ids`` holds little-endian
    unsigned 32-bit numbers. Null texts are empty and have the one token
    ``end``.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    last = np.array([end], dtype="<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = bpe_encoder(ranks.value)
        for frame in frames:
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids = encode(text or "") + last
                n = len(ids) // 4
                at = 0
                for piece in range(-(-n // capacity)):
                    to = at + ((n - 1) % capacity + 1 if piece == 0 else capacity)
                    rows.append((doc, piece, at, to - at, ids[4 * at : 4 * to]))
                    at = to
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")
