"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import numpy as np

from trendlens.llm import ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def ranking(documents, items, k):
    """All scores by their definition: (item, rank, document, score)."""
    counted = [(i, Counter(terms_of(t))) for i, t in documents if terms_of(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counted:
            length = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * length))
                        for t in set(terms_of(text)) if t in c)
            scores += [(-score, i)] if score else []
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_rankings_equal_all_scores(spark, monkeypatch):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcÉé1", k=draw.randint(1, 3))) for _ in range(150)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([1, 5, 30, 300]))) for _ in range(200)]
    texts += texts[:30] + [None, "", "?!", "Zeta zeta " * 5000]
    documents = list(enumerate(texts))
    draw.shuffle(documents)
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 8, 40])))) for i in range(15)]
    items += [(15, None), (16, "nowhere"), (17, "ZETA")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, score int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    expected = ranking(documents, items, 10)
    # Small stripes and passes, so that several of each are merged.
    for stripe, terms in ((1 << 21, 1 << 21), (500, 100)):
        monkeypatch.setattr(ranked_search, "STRIPE_WORDS", stripe)
        monkeypatch.setattr(ranked_search, "PASS_TERMS", terms)
        found = ranked_search.search_documents(frame, tests, 10)
        assert sorted(tuple(r) for r in found.collect()) == expected
    assert ranked_search.search_documents(frame.where("false"), tests).count() == 0
    assert ranked_search.search_documents(frame, tests.where("false")).count() == 0


def test_treap_opens_few_ranges_for_a_rare_term():
    """One document with a high impact is found without reading the others."""
    columns = np.arange(4096)
    impacts = np.full(4096, 10)
    impacts[1234] = 500
    treap = ranked_search.open_treap(
        ranked_search.build_treap(np.zeros(4096, np.int64), columns, impacts))
    found, sums = ranked_search.best_columns(treap, np.array([0]), np.array([3]), 1, 100)
    assert found.tolist() == [1234] and sums.tolist() == [1500]
