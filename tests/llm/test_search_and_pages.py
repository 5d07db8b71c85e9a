"""Search, hard negatives and page texts against brute force, on small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quire.llm.hard_negatives import hard_negatives
from quire.llm.main_text import extracted, main_text
from quire.llm.search import ranked_documents, sharing_plan

TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> list[str]:
    return TERMS.findall((text or "").translate(UPPER))


def ranked(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, wanted in items.items():
        found = []
        for i, c in counts:
            damping = 8 * (10 + 90 * c.total() * n_docs // max(1, n_terms))
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + damping)) for t in wanted & c.keys())
            if score > 0 and i is not None:
                found.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows, key=repr)


def test_search_matches_brute_force(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcÄé9", k=rng.randint(1, 3))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(50)]
    docs = [*enumerate(texts), (90, None), (91, ""), (92, "!?"), (93, texts[0]), (94, texts[0]), (None, texts[1]), (95, "A b-C " * 3000)]
    asked = [(i, " ".join(words[i : i + 12])) for i in range(0, 40, 4)] + [(100, None), (101, "..."), (4, "extra Äé"), (None, words[3])]
    items: dict = {}
    for item, text in asked:
        items.setdefault(item, set()).update(terms(text))
    got = ranked_documents(
        spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, item_id string").repartition(3),
        spark.createDataFrame([(i, t, "clash") for i, t in asked], "item_id long, text string, score string"), k=7,
    )
    assert sorted(map(tuple, got.collect()), key=repr) == ranked(docs, items, 7)


def test_search_over_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert ranked_documents(nothing, items).count() == 0
    assert ranked_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_common_term_sets_are_joined_once():
    plan = sharing_plan({1: {b"a", b"b", b"c", b"x"}, 2: {b"a", b"b", b"c", b"y"}, 3: {b"a", b"b"}, 4: {b"z"}})
    names = {leaf: {t for t, i in plan.terms.items() if plan.leaf[i] == leaf} for leaf in range(plan.n_leaves)}
    for k, (a, b) in enumerate(plan.joins, plan.n_leaves):
        names[k] = names[a] | names[b]
    assert [set().union(*(names[n] for n in nodes)) for nodes in plan.parts] == [{b"a", b"b", b"c", b"x"}, {b"a", b"b", b"c", b"y"}, {b"a", b"b"}, {b"z"}]
    assert {b"a", b"b"} in names.values() and {b"a", b"b", b"c"} in names.values()


@pytest.mark.parametrize("size", [1.0, 1e17])
def test_hard_negatives_match_brute_force(spark, size):
    rng = random.Random(9)
    rows = [(i, [rng.gauss(0, size) for _ in range(6)], i % 3) for i in range(150)]
    rows += [(200 + i, rows[i % 2][1], i % 3) for i in range(40)]  # two vectors that repeat often
    rows += [(300, [0.0] * 6, 1), (301, rows[4][1][:3], 2), (302, [], 0), (303, None, 1), (304, rows[0][1], None), (None, rows[0][1], 1)]
    rows += [(310, [1.0, None, 1.0, 0.0, 0.0, 0.0], 1), (320, [math.nan] * 6, 1), (330, [math.inf] * 6, 1)]
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows[:193]]

    def score(a, b):
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(a, b))))

    expected = []
    for a, v, label in whole:
        if a % 10:
            continue
        order = sorted((-score(v, w), i, other) for i, w, other in whole if i != a)
        for s, p, _ in [x for x in order if x[2] == label][:5]:
            hard = [(n, i) for n, i, other in order if other != label and -30 * s <= -100 * n <= -90 * s][:10]
            expected += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(hard, 1)]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, rank string").repartition(3)
    assert sorted(map(tuple, hard_negatives(vectors, "vec_id % 10 = 0").collect())) == sorted(expected)
    assert hard_negatives(vectors.limit(0), "vec_id % 10 = 0").count() == 0


PARAGRAPH = "Several sentences of an article, long enough to stand out from what surrounds it on the page, make up this text."
#: Pages made up for the test, with their main texts.
PAGES = {
    None: "",
    "": "",
    "<p>only": "only",
    "plain 1 < 2 &amp; more": "plain 1 < 2 & more",
    f"<title>T</title><nav>Home</nav><article><h1>A &eacute;</h1>\n<p>x<br>y&nbsp; z<p>{PARAGRAPH}<aside>See also</aside><p>End.</article><footer>&copy; me</footer>":
        f"A é\n\nx y z\n\n{PARAGRAPH}\n\nEnd.",
    f"<script>var t='</p><p>no';</script><style>p{{}}</style><article><p>w</article><div class='ad'>{PARAGRAPH}</div>": "w",
    f"<body class='has-sidebar'><div id=top-menu><a href=/>Home</a></div><div id=cookie-notice>{PARAGRAPH}</div>"
    f"<form id=page><div class=post><h2>Title</h2><p>{PARAGRAPH}</p><ul><li>one<li>two</ul><p>End.</p><form><p>Your name</p></form></div></form>"
    f"<div class=sidebar>{PARAGRAPH}</div><section id=comments><p>{PARAGRAPH}</p></section>": f"Title\n\n{PARAGRAPH}\n\none\n\ntwo\n\nEnd.",
    f"<div>Home | News</div><h1>Title</h1><p>{PARAGRAPH}</p><p>Short.</p><p>{PARAGRAPH}</p><h3>2 Comments</h3><p>{PARAGRAPH}</p><div>Copyright 2020 us</div>":
        f"Title\n\n{PARAGRAPH}\n\nShort.\n\n{PARAGRAPH}",
    "<ul><li><a href=/a>One link</a><li><a href=/b>Another link</a></ul>": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    assert main_text(html) == PAGES[html]


def test_very_long_page():
    assert main_text("<article>" + "<p>word word</p>" * 50_000) == "\n\n".join(["word word"] * 50_000)
    assert main_text("<div>" * 3000 + PARAGRAPH) == PARAGRAPH


def test_every_page_is_returned(spark):
    rows = [(i, None if i % 2 else "u", html, "clash") for i, html in enumerate(PAGES)] + [(None, None, "<p>x", None)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extracted(pages).collect()), key=repr) == sorted(
        [(i, None if i % 2 else "u", text) for i, text in enumerate(PAGES.values())] + [(None, None, "x")] * 2, key=repr
    )
    assert extracted(pages.limit(0)).count() == 0
