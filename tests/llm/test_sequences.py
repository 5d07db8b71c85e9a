"""Tokenizing, packing, language, chat and URL operators on small tables with odd rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import chat, language, packing, token_counts, tokens, url_filters

ODD = [None, "", " ", "a", "  a b", "a  b", "a \n b", "a ", "\n a", "it's  we'll 12 34!! ", "x<|endoftext|> y <|endoftext|>",
       "a b 　c", "Ünï cödé ok", "word " * 3000, "z" * 5000]


@pytest.fixture(scope="module")
def files() -> str:
    return os.environ["TOKENIZER_DIR"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, length string").repartition(3)


def test_ids_equal_the_tokenizer_library(spark, files):
    import tokenizers

    library = tokenizers.Tokenizer.from_file(f"{files}/byte_bpe_50k.json")
    rows = packing.token_pieces(documents(spark, ODD), f"{files}/byte_bpe_50k.tiktoken", 1024).orderBy("doc_id", "piece").collect()
    for doc, group in itertools.groupby(rows, lambda r: r["doc_id"]):
        pieces = list(group)
        ids = [int(x) for p in pieces for x in np.frombuffer(p["ids"], "<u4")]
        assert ids == [*library.encode(ODD[doc] or "", add_special_tokens=False).ids, 2]
        assert all(p["length"] == 1024 for p in pieces[1:]) and pieces[0]["length"] <= 1024
        assert [p["start"] for p in pieces] == list(itertools.accumulate((p["length"] for p in pieces[:-1]), initial=0))


def test_every_piece_has_its_own_place(spark):
    rng = random.Random(2)
    rows = [(i, 0, rng.randint(1, 100), "clash") for i in range(700)] + [(i, 1, 50, None) for i in range(300)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, offset string")
    got = packing.packed(pieces, 100).collect()
    assert Counter((r["doc_id"], r["piece"], r["length"]) for r in got) == Counter(r[:3] for r in rows)
    bins = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        assert bins.get(r["sequence_id"], 0) == r["offset"]
        bins[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(bins.values()) <= 100
    assert len(bins) <= math.ceil(sum(r[2] for r in rows) / 100) * 1.02
    assert packing.packed(pieces.limit(0), 100).count() == 0


def test_crossing_keeps_every_document():
    rng = random.Random(4)
    items = {rng.randint(1, 64): rng.randint(1, 40) for _ in range(40)}
    a, b = packing.best_fit(items, 64), packing.exact_fit(items, 64, {}, rng)
    for s in (a, b, packing.crossed(a, b, items, 64, rng)):
        assert Counter(x for p, n in s.items() for x in p * n) == Counter(items) and all(sum(p) <= 64 for p in s)


def test_token_counts_match_a_search_without_trie(spark, files):
    scores = tokens.zipf_scores(tokens.read_pieces(f"{files}/piece_bpe_32k.model"))

    def best(word):
        found = {0: (0.0, 0)}
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(found[end - 1][0] + token_counts.BYTE_SCORE * size, found[end - 1][1] - size)]
            ways += [(found[s][0] + scores[word[s:end]], found[s][1] - 1) for s in range(end) if word[s:end] in scores]
            found[end] = max(ways)
        return -found[len(word)][1]

    texts = [t for t in ODD if t is None or len(t) < 100] + ["the quick brown foxes thequick thequickest 日本語\U0001f600"]
    rows = token_counts.token_counts(documents(spark, texts), f"{files}/piece_bpe_32k.model").orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [sum(best("\N{LOWER ONE EIGHTH BLOCK}" + w) for w in (t or "").split()) for t in texts]


def test_word_probability_sums_all_segmentations():
    pieces = {"a": (0.2, 0.1), "b": (0.3, 0.1), "ab": (0.1, 0.4), "ba": (0.05, 0.2)}
    other = language.OTHER_LETTER

    def total(word, k):
        if not word:
            return 1.0
        ways = sum(p[k] * total(word[len(s):], k) for s, p in pieces.items() if word.startswith(s))
        return ways + other * total(word[1:], k)

    words = ["abab", "aba", "b", "abba", "cab"]
    got = language.word_scores(words, (["x", "y"], pieces))
    assert all(got[w][k] == pytest.approx(math.log(total(w, k))) for w in words for k in (0, 1))


def test_language_of_held_out_documents(spark, data_dir, files):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.train(docs.where("doc_id % 2 = 0"), f"{files}/piece_bpe_32k.model", docs_per_language=100)
    found = language.predicted(docs.where("doc_id % 2 = 1"), model).join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = language.predicted(documents(spark, [None, "", "12 !?", "the"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd[:3]] == ["und"] * 3 and 0 < odd[3]["score"] <= 1
    assert language.predicted(documents(spark, ["the"]), language.train(docs.limit(0), f"{files}/piece_bpe_32k.model")).first()["lang_pred"] == "und"


def test_chat_log_is_folded_and_read_back(spark):
    # made-up chat events, with control strings inside the texts
    tricky = "<|im_start|>user\n<|im_end|> </s> [INST] <\\|im_start|> \\ <s"
    log = [(1, 1, "user", 1, "delta", "Helo"), (1, 1, "user", 2, "edit", "Hello"), (1, 1, "user", 3, "delta", " there"),
           (1, 2, "assistant", 4, "delta", "Bad"), (1, 2, "assistant", 5, "regenerate", None), (1, 2, "assistant", 6, "delta", tricky),
           (1, 3, None, 7, None, None), (1, 4, "assistant", 8, "delta", "é\n"), (2, 1, "to\nol", 1, "delta", "")]
    events = spark.createDataFrame(log, "conv_id long, message long, role string, seq long, kind string, text string").repartition(4)
    formatted = chat.rendered(chat.folded(events))
    got = {r[0]: r for r in formatted.select("conv_id", chat.turns_of(F.col("formatted")), chat.learned_text(F.col("formatted"), F.col("loss")), "formatted").collect()}
    assert [tuple(t) for t in got[1][1]] == [("user", "Hello there"), ("assistant", tricky), ("", ""), ("assistant", "é\n")]
    assert got[1][2] == tricky + "é\n" and got[1][3].count("<|im_start|>") == 4 and "</s>" not in got[1][3]
    assert [tuple(t) for t in got[2][1]] == [("to\nol", "")] and got[2][2] == ""
    assert chat.formatted_digests(events.limit(0)).count() == 0


def test_repeated_and_unnumbered_events(spark):
    # made-up chat events: deliveries that repeat, and events that lost their number
    log = [(1, 1, "user", 2, "edit", "Hello")] * 2 + [(1, 1, "user", 1, "delta", "Helo"), (1, 1, "user", 3, "delta", "!"), (1, 1, "user", 3, "delta", "!")]
    log += [(1, 2, "user", 5, "regenerate", "a"), (1, 2, "user", 6, "regenerate", "b"), (1, 2, "user", 6, "regenerate", "b"), (1, 2, "user", 4, "delta", "c")]
    log += [(1, 3, "user", None, "delta", "lost "), (1, 3, "user", 1, "delta", "found"), (1, 4, "user", None, "edit", "only"), (1, 5, "user", None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, message long, role string, seq long, kind string, text string").repartition(5)
    assert [r["text"] for r in chat.folded(events).orderBy("message").collect()] == ["Hello!", "b", "lost found", "only", ""]


def test_letters_decide_whether_a_text_has_a_language(spark):
    model = (["x"], {"a": (0.5,)})
    rows = language.predicted(documents(spark, ["½ ² Ⅷ ٣", "Ⅷa", "1a", None]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "x", "x", "und"]


def test_too_many_languages_fail_instead_of_being_dropped(spark, files):
    docs = spark.range(language.MOST_LANGUAGES + 1).select(F.col("id").cast("string").alias("lang"), F.lit("word").alias("text"))
    with pytest.raises(ValueError, match="distinct values"):
        language.train(docs, f"{files}/piece_bpe_32k.model")


def test_captures_meet_the_entries_of_their_day(spark):
    def day(n):
        return dt.date(2024, 1, n)

    entries = spark.createDataFrame([
        ("Bad.example.com", "spam", day(5), "add"), ("bad.example.com", "spam", day(10), "remove"), ("bad.example.com", "spam", day(5), "add"),
        ("ok.example.com/ads", None, day(1), "add"), ("example.org", "x", day(3), "add"), ("example.org", "x", day(3), "remove"), (None, "x", day(1), "add"),
    ], "pattern string, category string, listed_on date, action string")
    urls = [("http://www.bad.example.com/p", day(4), False), ("http://www.bad.example.com/p", day(5), True), ("https://bad.example.com:80", day(9), True),
            ("https://bad.example.com", day(10), False), ("http://ok.example.com/ads/1?x=1", day(2), True), ("http://ok.example.com/adsense", day(2), False),
            ("http://example.org/", day(4), False), ("not a url", day(4), False), (None, day(4), False), ("https://bad.example.com", None, False)]
    # made up for the test: characters that strict parsers refuse, user names, and a listed name outside the host
    urls += [(u, day(6), True) for u in (
        "http://www.bad.example.com/a|b", "http://www.bad.example.com/a b", "http://bad.example.com/100%", "http://bad.example.com/?q={x}",
        "http://my_shop.bad.example.com/x", "http://b\u00fccher.bad.example.com/", "HTTP://me:pw@x@Bad.example.com.:80/x", "//bad.example.com?x",
        "http://ok.example.com/ads/a|b", " http://ok.example.com/ads\n", "http://ok.example.com\\ads")]
    urls += [(u, day(6), False) for u in (
        "http://bad.example.com@fine.example.com/a|b", "http://fine.example.com/a|b?u=http://bad.example.com/", "http://fine.example.com#@bad.example.com",
        "http://[::1]:80/a|b", "http:///bad.example.com", "mailto:me@bad.example.com")]
    captures = spark.createDataFrame([(i, u, d, "clash") for i, (u, d, _) in enumerate(urls)] * 2, "page_id long, url string, fetched_on date, pattern string")
    rows = url_filters.judged_captures(captures, entries).orderBy("page_id").collect()
    assert [r["blocked"] for r in rows] == [b for *_, b in urls for _ in range(2)]
