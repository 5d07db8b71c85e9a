"""The text jobs over a folder of tables with null, empty and repeated texts: what their digests say is read back by hand."""

from __future__ import annotations

import os
import random
import zlib
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from quire.llm import queries

PASSAGE = " ".join(f"word{i}" for i in range(60))  # over 200 bytes


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random words with a copy and a shared passage, made up for the test."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdehilnorst", k=rng.randint(2, 8))) for _ in range(300)]
    prose = {i: " ".join(rng.choices(words, k=90)) for i in range(12)}
    return prose | {20: None, 21: "", 22: prose[0], 23: f"{prose[1][:300]} é {PASSAGE}", 24: f"{PASSAGE} {prose[2][:300]}", 25: "½ 12", 26: " ".join(rng.choices(words, k=2000))}


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("texts")
    rows = [(i, t, "en" if i % 3 else None, "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, texts[3][:150]), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, "u", "<article><p>Ünd</p></article>"), (2, None, None)], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return str(folder)


def rows_by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_quality_verdicts(spark, root, texts):
    rows = rows_by_id(queries.quality_verdicts(spark, root))
    assert {i: r["n_words"] for i, r in rows.items()} == {i: len((t or "").split()) for i, t in texts.items()}
    assert all(r["base_failed"] == (r["n_words"] < 50) and not (r["base_failed"] and r["kept"]) for r in rows.values())


def test_near_duplicate_groups(spark, root, texts):
    rows = rows_by_id(queries.near_duplicate_groups(spark, root))
    assert rows.keys() == texts.keys() and all(len(r["fingerprint"]) == 16 for r in rows.values())
    assert rows[22]["component_id"] == 0 and rows[21]["component_id"] == rows[20]["component_id"] == 20
    assert rows[20]["fingerprint"] == "0" * 16 and rows[5]["component_id"] == 5


def test_repeated_substrings(spark, root, texts):
    rows = rows_by_id(queries.repeated_substrings(spark, root))
    assert rows[0]["n_removed"] == rows[0]["n_bytes"] == len(texts[0]) and rows[0]["kept_sha256"] == sha256(b"").hexdigest()
    assert (rows[20]["n_bytes"], rows[20]["n_spans"], rows[20]["kept_sha256"]) == (0, 0, sha256(b"").hexdigest())
    # documents 1 and 23 share the first 300 bytes of document 1
    assert rows[1]["n_removed"] >= 300 and rows[23]["n_spans"] == 2 and rows[5]["kept_sha256"] == sha256(texts[5].encode()).hexdigest()


def test_shuffled_shards(spark, root, texts):
    rows = rows_by_id(queries.shuffled_shards(spark, root))
    assert {i: (r["size"], r["text_crc32"]) for i, r in rows.items()} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert sorted((r["slot"], r["shard"]) for r in rows.values()) == [(k // 8, k % 8) for k in range(len(texts))]


def test_contaminated_documents(spark, root):
    assert [(r["doc_id"], r["item_id"]) for r in queries.contaminated_documents(spark, root).collect()] == [(3, 1)]


def test_document_languages(spark, root, texts):
    rows = rows_by_id(queries.document_languages(spark, root))
    assert {i: r["held_out"] for i, r in rows.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert {i for i, r in rows.items() if r["lang_pred"] == "und"} == {20, 21, 25} and rows[1]["lang_pred"] == "en"


def test_packed_sequences(spark, root, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    rows = queries.packed_sequences(spark, root).orderBy("doc_id", "piece").collect()
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = [r for r in rows if r["doc_id"] == i]
        assert [r["start"] for r in pieces] == [sum(r["length"] for r in pieces[:k]) for k in range(len(pieces))]
        for r in pieces:
            part = ids[r["start"] : r["start"] + r["length"]]
            assert r["ids_crc32"] == zlib.crc32(b"".join(t.to_bytes(4, "little") for t in part))
        assert sum(r["length"] for r in pieces) == len(ids) and (len(pieces) > 1) == (len(ids) > 1024)


def test_token_counts(spark, root, texts):
    rows = rows_by_id(queries.token_counts(spark, root))
    assert rows[20]["n_tokens"] == rows[21]["n_tokens"] == 0 < rows[22]["n_tokens"] == rows[0]["n_tokens"]


def test_search_results_and_page_texts(spark, root):
    best = queries.search_results(spark, root).orderBy("rank").collect()
    assert best[0]["doc_id"] == 3 and [r["rank"] for r in best] == [*range(1, len(best) + 1)] and {r["item_id"] for r in best} == {1}
    assert sorted(map(tuple, queries.page_texts(spark, root).collect())) == [(1, "u", "Ünd", 3), (2, None, "", 0)]
