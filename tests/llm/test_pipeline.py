"""The corpus pipeline over small tables with odd rows, made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest


@pytest.fixture()
def tables(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n)).capitalize() + "."

    item, shared = prose(30), prose(60)
    docs = {i: prose(120) for i in range(40)}
    docs |= {50: docs[3], 51: None, 52: "", 53: "too short", 54: prose(60) + " " + item + " " + prose(40), 55: prose(80) + " " + shared, 56: shared + " " + prose(80), 57: prose(3000)}
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_keeps_clean_documents_once(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    rows = packed.collect()
    assert {r["doc_id"] for r in rows} == {*range(40), 55, 56, 57}  # no copy, no short text, no benchmark item
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in places.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024
    tokens = {i: sum(r["length"] for r in rows if r["doc_id"] == i) for i in (1, 55)}
    assert tokens[55] < tokens[1]  # the passage that two documents share is cut from both


def test_pipeline_of_an_empty_table(spark, tables, tmp_path_factory):
    empty = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
