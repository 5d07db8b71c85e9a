"""Removal of long substrings that occur more than once in the corpus.

The method is that of suffix sorting by bucket pointer refinement, cut off at
the wanted length. Every position starts in the bucket of its ``q`` bytes, an
eighth of ``length``. A bucket is refined by the bucket identifiers at later
offsets: (bucket at p, bucket at p + q) names the bucket of 2q bytes, and the
refined names serve again at twice the offset, up to ``length`` bytes.
Identifiers are 64-bit mixes of the identifiers they come from, so a task
names buckets without asking others.

Only buckets with members are sorted between tasks, and few positions need
it. Each window of ``length`` bytes owns one pivot, the position with the
least hash of 8 bytes in its first half, which depends on the window's content
alone. Windows with the same pivot form a run. A first round sorts runs by the
half-length bucket of their pivot. A run alone in its bucket cannot repeat.
If all runs of a bucket cover the same bytes, all of them repeat. Otherwise one
run of each content, the ones that differ, have their windows named and sorted
singly in a second round. There each window has a second name, a sum over its
bytes, so that a chance match of one name cuts no text.

Texts travel as compressed blocks of whole documents. What tasks exchange are
sorted name arrays, each name once per block, so that a passage in a third of
all documents costs a task no more than one name a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.session import materialized


BLOCK_BYTES = 1 << 20
#: Text bytes whose names one task sorts at a time, about.
BUCKET_BYTES = 1 << 23
#: Windows that are named at a time, few enough for the processor's cache.
SEGMENT = 1 << 14
ODD = np.uint64(0x9E3779B97F4A7C15)
ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)
SHIFT = np.uint64(32)
LOW = np.uint64(0xFFFFFFFF)

#: What a bucket says of a run: no repeat; all windows repeat; the same, and its windows are compared with
#: others; its windows must be compared.
ALONE, REPEATED, REPEATED_SHOWN, UNSURE = range(4)


def spread(x: np.ndarray) -> np.ndarray:
    """Numbers turned into identifiers in which every bit depends on all bits."""
    x = (x ^ (x >> SHIFT)) * ODD
    x ^= x >> np.uint64(29)
    x *= ODD2
    x ^= x >> SHIFT
    return x


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One identifier for each ordered pair of identifiers."""
    x = a * ODD
    x += b
    x ^= x >> SHIFT
    return x


#: A number for each byte, and the odd factor of its place, for the second names.
BYTE_NUMBERS = spread(np.arange(1, 257, dtype=np.uint64))
PLACE = np.uint64(0xD1342543DE82EF95)
BACK = np.uint64(pow(int(PLACE), -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def second_names(data: bytes, at: np.ndarray, length: int) -> np.ndarray:
    """32-bit names of the windows that begin ``at``, which share nothing with those of ``Buckets``."""
    if not len(at):
        return np.zeros(0, dtype=np.uint32)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_NUMBERS[np.frombuffer(data, dtype=np.uint8)] * powers(PLACE, len(data)), out=total[1:])
    return ((total[at + length] - total[at]) * powers(BACK, len(data))[at] >> SHIFT).astype(np.uint32)


class Buckets:
    """Bucket names of all windows of ``length`` bytes in texts that lie one after the other in ``data``."""

    def __init__(self, data: bytes, ends: np.ndarray, length: int):
        reach = length - 4 * -(-length // 8)
        n = max(0, len(data) - length + 1)
        fits = np.ones(n, dtype=bool)
        for end in ends[:-1]:
            fits[max(0, end - length + 1) : end] = False
        at = np.flatnonzero(fits)
        self.window, half, pivot = np.empty(n, dtype=np.uint64), np.empty(n + reach, dtype=np.uint64), np.empty(n, dtype=np.int64)
        for start in range(0, n, SEGMENT):
            size = min(SEGMENT, n - start)
            self.window[start : start + size], half[start : start + size + reach], pivot[start : start + size] = _segment(data, start, size, length)
        pivot = pivot[at]
        new = np.flatnonzero(np.diff(pivot, prepend=-1))
        pivot = pivot[new]
        self.first, self.last = at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at
        place = ((self.last - self.first).astype(np.uint64) << SHIFT) | (pivot - self.first).astype(np.uint64)
        self.bucket = half[pivot]
        self.content = pair(pair(self.window[self.first], self.window[self.last]), spread(place))


def _segment(data: bytes, start: int, size: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of ``size`` windows from ``start``: their names, the half-length names from there on, and the pivots."""
    q = -(-length // 8)
    reach = length - 4 * q
    part = data[start : start + size + length - 1] + bytes(7)
    word = spread(np.ndarray(shape=(len(part) - 7,), dtype="<u8", buffer=part, strides=(1,)))
    name = word[: len(word) - q + 1]
    for i in [*range(8, q - 7, 8), *([q - 8] if q % 8 else [])]:
        name = pair(name, word[i : i + len(name)])
    for offset in (q, 2 * q):
        name = pair(name[:-offset], name[offset:])
    # the pivot: least identifier of 8 bytes, then leftmost, at an offset up to reach
    rank = (word[: size + reach] & ~LOW) | np.arange(size + reach, dtype=np.uint64)
    step = 1
    while 2 * step <= reach + 1:
        rank = np.minimum(rank[:-step], rank[step:])
        step *= 2
    least = np.minimum(rank[:size], rank[reach + 1 - step : reach + 1 - step + size])
    return pair(name[:size], name[reach : reach + size]), name, (least & LOW).astype(np.int64) + start


def numbers_in(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of the closed intervals, one interval after the other."""
    sizes = last - first + 1
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def distinct_names(bucket: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in order, whether each comes more than once, and the place of every input pair among them."""
    order = np.lexsort((content, bucket))
    b, c = bucket[order], content[order]
    new = np.ones(len(b), dtype=bool)
    new[1:] = (b[1:] != b[:-1]) | (c[1:] != c[:-1])
    place = np.empty(len(b), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return b[new], c[new], np.bincount(place, minlength=new.sum()) > 1, place


def name_rows(block: int, bits: int, bucket: np.ndarray, content: np.ndarray) -> list[tuple]:
    """Rows for ``judged``: the block's distinct names, cut by their first ``bits`` bits."""
    b, c, several, _ = distinct_names(bucket, content)
    parts = (b >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
    return [
        (int(parts[i]), block, b[i:j].tobytes(), c[i:j].tobytes(), several[i:j].tobytes())
        for i, j in zip(cuts[:-1], cuts[1:])
    ]


NAMES = "part long, block long, bucket binary, content binary, several binary"


def judge(group: pd.DataFrame) -> pd.DataFrame:
    """Sort the names of one part and say for each what ``ALONE`` ... ``UNSURE`` stand for."""
    group = group.sort_values("block")
    sizes = group["several"].map(len).to_numpy()
    bucket = np.frombuffer(b"".join(group["bucket"]), dtype=np.uint64)
    content = b"".join(group["content"])
    content = np.frombuffer(content, dtype=f"u{len(content) // len(bucket)}")
    weight = 1 + np.frombuffer(b"".join(group["several"]), dtype=np.uint8).astype(np.int64)
    order = np.lexsort((content, bucket))
    b, c, weight = bucket[order], content[order], weight[order]
    new_bucket = np.append(True, b[1:] != b[:-1])
    new_content = new_bucket | np.append(True, c[1:] != c[:-1])
    of_bucket, of_content = np.cumsum(new_bucket) - 1, np.cumsum(new_content) - 1
    members = np.bincount(of_bucket, weight)[of_bucket]
    contents = np.bincount(of_bucket, new_content)[of_bucket]
    equal = np.bincount(of_content, weight)[of_content]
    code = np.where(
        members == 1, ALONE,
        np.where(contents == 1, REPEATED, np.where(equal == 1, UNSURE, np.where(new_content, REPEATED_SHOWN, REPEATED))),
    ).astype(np.uint8)
    codes = np.empty_like(code)
    codes[order] = code
    return pd.DataFrame({
        "block": group["block"].to_numpy(), "part": group["part"].to_numpy(),
        "codes": [x.tobytes() for x in np.split(codes, np.cumsum(sizes)[:-1])],
    })


def judged(names: DataFrame) -> DataFrame:
    """(``block``, ``codes``): one byte for each distinct name of a block, in order."""
    codes = names.groupBy("part").applyInPandas(judge, "block long, part long, codes binary")
    return codes.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "codes"))).alias("codes"))


def codes_of(parts: list | None) -> np.ndarray:
    return np.frombuffer(b"".join(p["codes"] for p in (() if parts is None else parts)), dtype=np.uint8)


def to_block(rows: pa.RecordBatch) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(rows)
    return out.getvalue().to_pybytes()


def text_bytes(rows: pa.Table, text: str) -> tuple[bytes, np.ndarray]:
    """All texts one after the other, and where each ends; null is empty."""
    texts = [t or b"" for t in rows[text].cast(pa.large_binary()).to_pylist()]
    return b"".join(texts), np.cumsum([len(t) for t in texts], dtype=np.int64)


def blocks_of(docs: DataFrame, text: str) -> DataFrame:
    """(``block``, ``rows``, ``n_bytes``): whole rows in compressed blocks of about ``BLOCK_BYTES`` of text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = pa.compute.binary_length(batch[batch.schema.get_field_index(text)]).fill_null(0).to_numpy(zero_copy_only=False)
            number = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
            cuts = np.flatnonzero(np.diff(number, prepend=-1, append=-1))
            for i, j in zip(cuts[:-1], cuts[1:]):
                yield pa.RecordBatch.from_pydict({"rows": [to_block(batch.slice(i, j - i))], "n_bytes": [int(sizes[i:j].sum())]})

    return materialized(docs.mapInArrow(pack, "rows binary, n_bytes long").withColumn("block", F.monotonically_increasing_id()))


def repeats_removed(docs: DataFrame, length: int = 200, text: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with a struct ``removal``: ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Removed is each byte of ``text`` (as UTF-8) that lies in a string of
    ``length`` bytes which also starts anywhere else, in the same text or
    another; overlaps count, and all copies go. ``n_spans`` counts the maximal
    removed runs. A null text is empty. ``length`` is 64 or more. An existing
    column ``removal`` is replaced. If ``decoded``, ``kept`` is a string,
    without the parts of characters that a cut has left.
    """
    if length < 64:
        raise ValueError("length must be 64 or more")
    docs = docs.drop("removal")
    blocks = blocks_of(docs, text)
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    bits = max(1, (total // BUCKET_BYTES).bit_length())

    def read(rows: bytes) -> tuple[pa.Table, bytes, np.ndarray, Buckets]:
        table = pa.ipc.open_stream(rows).read_all()
        data, ends = text_bytes(table, text)
        return table, data, ends, Buckets(data, ends, length)

    def run_names(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, rows in zip(frame["block"], frame["rows"]):
                b = read(rows)[3]
                yield pd.DataFrame(name_rows(block, bits, b.bucket, b.content), columns=["part", "block", "bucket", "content", "several"])

    def run_codes(b: Buckets, codes: list | None) -> np.ndarray:
        return codes_of(codes)[distinct_names(b.bucket, b.content)[3]]

    def shown_windows(b: Buckets, codes: np.ndarray) -> np.ndarray:
        shown = codes >= REPEATED_SHOWN
        return numbers_in(b.first[shown], b.last[shown])

    def window_names(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, rows, codes in zip(frame["block"], frame["rows"], frame["runs"]):
                _, data, _, b = read(rows)
                at = shown_windows(b, run_codes(b, codes))
                yield pd.DataFrame(name_rows(block, bits, b.window[at], second_names(data, at, length)), columns=["part", "block", "bucket", "content", "several"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                table, data, ends, b = read(row["rows"])
                runs = run_codes(b, row["runs"])
                whole = (runs == REPEATED) | (runs == REPEATED_SHOWN)
                single = shown_windows(b, runs)
                codes = codes_of(row["windows"])[distinct_names(b.window[single], second_names(data, single, length))[3]]
                repeated = single[(codes == REPEATED) | (codes == REPEATED_SHOWN)]
                change = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(change, b.first[whole], 1)
                np.add.at(change, b.last[whole] + length, -1)
                np.add.at(change, repeated, 1)
                np.add.at(change, repeated + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                bytes_ = np.frombuffer(data, dtype=np.uint8)
                found = []
                for start, end in zip(np.append(0, ends[:-1]), ends):
                    cut = gone[start:end]
                    kept = bytes_[start:end][~cut].tobytes()
                    found.append({
                        "n_bytes": int(end - start), "n_removed": int(cut.sum()),
                        "n_spans": int(np.count_nonzero(np.diff(cut.astype(np.int8), prepend=0) == 1)),
                        "kept": kept.decode("utf-8", "ignore") if decoded else kept,
                    })
                kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.string() if decoded else pa.binary())])
                yield from table.append_column("removal", pa.array(found, kind)).to_batches()

    runs = judged(blocks.mapInPandas(run_names, NAMES)).withColumnRenamed("codes", "runs")
    marked = materialized(runs)
    windows = judged(blocks.join(marked, "block").mapInPandas(window_names, NAMES)).withColumnRenamed("codes", "windows")
    schema = StructType([*docs.schema, *StructType.fromDDL(f"removal struct<n_bytes:long,n_removed:long,n_spans:long,kept:{'string' if decoded else 'binary'}>")])
    return blocks.join(marked, "block", "left").join(windows, "block", "left").select("rows", "runs", "windows").mapInArrow(remove, schema)


def without_repeats(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """``docs`` with repeated strings cut from ``text``, other columns unchanged.

    Parts of characters at a cut go too. Documents of which nothing but white
    space is left are dropped, documents that had no text stay.
    """
    cut = repeats_removed(docs, length, text, decoded=True)
    left = F.when(F.col("removal.n_removed") == 0, F.col(text)).otherwise(F.col("removal.kept"))
    return cut.withColumn(text, left).where((F.col("removal.n_removed") == 0) | F.col(text).rlike(r"\S")).select(docs.columns)
