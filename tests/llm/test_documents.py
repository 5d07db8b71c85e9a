"""Operators on whole documents against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from quire.llm import contamination, quality, sharding, simhash, substrings

SCHEMA = "doc_id long, text string, lang string, shard string, removal string"


def texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages and odd texts, made up for the test."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.randint(20, 160))) for _ in range(25)]
    passage = " ".join(rng.choices(words, k=70))
    near = prose[3].split()
    near[5] = "other"
    return [None, "", " \n\t", "a", "a b", *prose, prose[0], prose[0], prose[1] + " end", " ".join(near),
            prose[4] + passage + prose[5], passage.upper() + "\n" + passage, passage, "ab" * 400, "é" * 300, "x " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "clash", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def removed(data: list[bytes], length: int) -> list[tuple]:
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out.append((len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [64, 100, 203])
def test_repeated_substrings_match_brute_force(docs, length):
    expected = removed([(t or "").encode() for t in texts()], length)
    got = {r["doc_id"]: r["removal"] for r in substrings.repeats_removed(docs, length).collect()}
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for _, r in sorted(got.items())] == expected


def test_equal_first_names_of_different_windows_cut_nothing():
    """Windows 0 and 2 are equal; window 1 only has their first name, by a chance made up for the test."""
    data = b"abcdefgh" + b"12345678" + b"abcdefgh"
    second = substrings.second_names(data, np.array([0, 8, 16]), 8)
    assert second[0] == second[2] != second[1]
    rows = substrings.name_rows(0, 1, np.zeros(3, dtype=np.uint64), second)
    codes = np.frombuffer(substrings.judge(pd.DataFrame(rows, columns=["part", "block", "bucket", "content", "several"]))["codes"][0], dtype=np.uint8)
    codes = codes[substrings.distinct_names(np.zeros(3, dtype=np.uint64), second)[3]]
    assert [c in (substrings.REPEATED, substrings.REPEATED_SHOWN) for c in codes] == [True, False, True]


def test_texts_without_repeats_keep_columns_and_rows(docs):
    cut = substrings.without_repeats(docs, 100)
    assert cut.columns == docs.columns
    rows = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert rows[0] is None and rows[1] == "" and 30 not in rows  # an exact copy loses everything and goes
    assert substrings.repeats_removed(docs.limit(0)).count() == 0


def test_fingerprint_groups_match_brute_force(docs):
    def reference(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [reference(t) for t in texts()]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    rows = sorted(simhash.near_duplicates(docs).collect())
    assert [(r["fp"] % 2**64, r["component_id"]) for r in rows] == list(zip(prints, group))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_keep_one_text(docs):
    """Rows that come twice, made up for the test, lose neither their text nor more than one copy."""
    once = docs.where("doc_id between 5 and 12")
    kept = simhash.first_of_each_group(once.unionByName(once))
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == sorted(once.collect())
    texts_left = substrings.without_repeats(kept, 200).select("doc_id", "text")
    assert sorted(texts_left.collect()) == sorted(once.select("doc_id", "text").collect())


def test_rows_without_id_stay_unless_a_named_copy_does(spark):
    rows = [(None, "only here and nowhere else"), (None, "a text that comes twice"), (4, "a text that comes twice"),
            (None, "two copies but no id at all"), (None, "two copies but no id at all")]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[3]} and kept.count() == 3


def test_thresholds_find_every_link():
    rng = random.Random(1)
    both = simhash.np.full((64, 64), 250.0)
    simhash.np.fill_diagonal(both, 500.0)
    for n in (10**3, 10**6, 10**10):
        plan = simhash.search_plan(n, both * n / 1000, 3)
        for _ in range(300):
            flips = set(rng.sample(range(64), 3))
            assert any(len(flips.intersection(bits)) <= t for bits, t in plan)


def test_quality_statistics_by_hand():
    text = "a b c\na b c\n\n #x* é\na b c"
    got = dict(zip((f.split()[0] for f in quality.STATISTICS.split(",")), quality.text_statistics(text.encode(), frozenset())))
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (11, 13, 2, 2, 9)


def test_binomial_bound_and_cutoffs():
    assert quality.binomial_tail(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality.binomial_tail(3, 3, 0.4) == 1.0
    assert quality.chosen_cutoff((0.5, 0.1), [0, 90], [5, 9], 1000, 10, 0.01, 0.01) == 0.5
    assert quality.chosen_cutoff((0.5, 0.1), [0, 0], [5, 9], 20, 10, 0.01, 0.01) is None


def test_quality_rules_drop_junk_and_keep_good_texts(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choices(["one", "two", "six", "ten", "old", "new", "red"], k=80)) for _ in range(1500)]
    rows = [(i, " ".join(w + "#$%" for w in t.split()) if i % 5 == 0 else t, "en", "x", "y") for i, t in enumerate(good)]
    docs = spark.createDataFrame([*rows, (9_000, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 > 0), None) for i in range(1500)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.keep_good(docs, labels).collect()}
    verdicts = quality.quality_verdicts(docs, labels)
    assert kept == {r["doc_id"] for r in verdicts.where("kept").collect()}
    base = {r["doc_id"] for r in verdicts.where("not base_failed").collect()}
    assert kept == {i for i in base if i % 5}
    assert quality.quality_verdicts(docs, labels.limit(0)).where("kept != (not base_failed)").count() == 0


@pytest.mark.parametrize("labelled", [0, 1])
def test_languages_with_few_labels_or_none_have_rules_too(spark, labelled):
    """Symbols after each word stand for junk, made up for the test."""
    rng = random.Random(6)
    good = [" ".join(rng.choices(["one", "two", "six", "ten", "old", "new", "red"], k=80)) for _ in range(1540)]
    rows = [(i, " ".join(w + "#$%" for w in t.split()) if i % 5 == 0 else t, "en" if i < 1500 else "fr") for i, t in enumerate(good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    stats = quality.statistics_table(docs, ())
    holdout = stats.where(f"doc_id < {1500 + labelled}").withColumn("good", F.col("doc_id") % 5 > 0)
    verdicts = quality.with_verdict(stats, quality.fit_cutoffs(holdout)).where("stratum = 'fr' and not base_failed").collect()
    assert {r["kept"] for r in verdicts} == {True, False}
    assert all(r["kept"] == (r["doc_id"] % 5 > 0) for r in verdicts)


def test_tiles_are_greedy_and_cover_moved_parts(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    moved = "x. Seven eight nine, ten eleven twelve! One two three four five six y"
    docs = spark.createDataFrame([(1, moved), (2, item.upper()), (3, "one two three four five z"), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["n_tiles"], r["n_tiled"]) for r in contamination.item_coverage(docs, items).collect()}
    assert got == {(1, 7): (2, 12), (2, 7): (1, 12), (3, 7): (1, 5)}
    assert [r["doc_id"] for r in contamination.without_contaminated(docs, items).orderBy("doc_id").collect()] == [3, 4, 5]


def test_contamination_goes_by_text_not_by_id(spark):
    item, other = "one two three four five six seven eight nine ten", "four words make this"
    rows = [(None, f"x {item} y"), (1, f"{item} z"), (1, "a clean text with the id of a bad one"), (2, "Four words: make this!"),
            (3, "make this four words"), (None, "clean"), (None, None), (2**60 + 1, f"a {item}")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, seed string")
    items = spark.createDataFrame([(1, item), (2, other), (3, ""), (None, "ten more words that no document holds at all here")], "item_id long, text string")
    kept = contamination.without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr) == sorted([rows[2], *rows[4:7]], key=repr)
    assert 2**60 + 1 in {r["doc_id"] for r in contamination.contaminated(docs, items).collect()}
    assert contamination.without_contaminated(docs, items.limit(0)).count() == len(rows)
    assert contamination.without_contaminated(docs.limit(0), items).count() == 0
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_coverage_matches_brute_force_tiling(spark):
    """The longest common run of unmarked words is marked again and again, on words made up for the test."""

    def covered(doc: list[str], item: list[str]) -> int:
        doc, item, total = list(doc), list(item), 0
        while True:
            runs = []
            for d in range(len(doc)):
                for i in range(len(item)):
                    n = 0
                    while d + n < len(doc) and i + n < len(item) and doc[d + n] == item[i + n] and doc[d + n]:
                        n += 1
                    runs.append((-n, d, i))
            n, d, i = min(runs, default=(0, 0, 0))
            if -n < contamination.SEED_WORDS:
                return total
            total -= n
            doc[d : d - n], item[i : i - n] = [""] * -n, [""] * -n

    rng = random.Random(8)
    items = [rng.choices("abcdefgh", k=30) for _ in range(4)]
    docs = []
    for k in range(24):
        parts = [items[k % 4][i : i + rng.randint(4, 16)] for i in rng.sample(range(25), 3)]
        docs.append(sum(parts, rng.choices("abxyz", k=5)))
    got = {(r["doc_id"], r["item_id"]): r["n_tiled"] for r in contamination.item_coverage(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"),
    ).collect()}
    want = {(d, i): n for d, doc in enumerate(docs) for i, item in enumerate(items) if (n := covered(doc, item))}
    assert got == want


def test_rows_without_ids_are_sharded_by_text(spark, scratch):
    rows = [(None, f"text {i}") for i in range(40)] + [(None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.write_shards(docs, f"{scratch}/s", 4)
    assert sorted((r["text"] or "" for r in got.collect())) == sorted(t or "" for _, t in rows)
    assert sorted((r["shard"], r["slot"]) for r in got.collect()) == sorted((i % 4, i // 4) for i in range(len(rows)))
    assert sharding.write_shards(docs.limit(0), f"{scratch}/none", 4).count() == 0


def test_bucket_starts_are_running_counts(spark):
    sizes = [(b, b % 7) for b in range(0, 20_000, 3)]
    starts = {r["_bucket"]: r["_start"] for r in sharding.bucket_starts(spark.createDataFrame(sizes, "_bucket long, count long")).collect()}
    total = 0
    for b, n in sizes:
        assert starts[b] == total
        total += n


def test_shards_hold_every_record_once(docs, scratch):
    got = sharding.write_shards(docs, f"{scratch}/shards", 4, seed=1)
    rows = got.collect()
    n = len(texts())
    assert sorted(r["doc_id"] for r in rows) == list(range(n))
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert all(x == list(range(len(x))) for x in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1

    def digest(rows):
        return hashlib.sha256(repr(sorted((r["doc_id"], r["text"]) for r in rows)).encode()).digest()

    assert digest(rows) == digest(docs.select("doc_id", "text").collect())
    assert [r["doc_id"] for r in got.orderBy(F.col("slot") * 4 + F.col("shard")).collect()] != list(range(n))
