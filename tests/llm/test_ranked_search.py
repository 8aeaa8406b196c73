"""Ranked search against scores computed for every document, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from strata.llm import ranked_search
from strata.llm.ranked_search import best_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCS = "doc_id long, text string, score string, terms string"
ITEMS = "item_id long, text string, n string"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total, n = sum(sum(c.values()) for _, c in counts), sum(bool(c) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, count in counts:
            m = 10 + 90 * sum(count.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                        for t in set(terms(text)) if count[t])
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return out


def found(spark, docs, items):
    docs = spark.createDataFrame([(*d, "x", None) for d in docs], DOCS).repartition(3)
    return sorted(map(tuple, best_documents(docs, spark.createDataFrame([(*i, None) for i in items], ITEMS)).collect()))


@pytest.mark.parametrize("tree_terms, leaf", [(1_000_000, 32), (3_000, 2)])
def test_against_all_scores(spark, monkeypatch, tree_terms, leaf):
    monkeypatch.setattr(ranked_search, "TREE_TERMS", tree_terms)
    monkeypatch.setattr(ranked_search, "LEAF_DOCS", leaf)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(150)]
    shares = [1 / (i + 1) for i in range(150)]
    docs = [(n, " ".join(rng.choices(words, shares, k=rng.randint(0, 60)))) for n in range(500)]
    # A large group of copies, whose ties go by id.
    docs += [(n, "W3 w7,w7 w90\n") for n in range(900, 1100)]
    items = [(n, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for n in range(25)]
    assert found(spark, docs, items) == sorted(plain(docs, items))


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "Straße ÉCOLE école"), (4, "école " * 200_000), (5, "other words"), (5, "other words"), (-6, "école")]
    items = [(1, "École"), (2, None), (3, "- !"), (4, "ÉCOLE other"), (5, "absent"), (7, "other other WORDS")]
    assert found(spark, docs, items) == sorted(plain(docs, items))
    assert found(spark, docs, [(1, "other"), (1, "école")]) == sorted(plain(docs, [(1, "other école")]))
    assert found(spark, [], items) == found(spark, docs, []) == found(spark, [(1, None)], items) == []


def test_queries_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 2)
    docs = [(n, f"a{n % 7} b{n % 5} c") for n in range(60)]
    items = [(n, f"a{n} b{n} c") for n in range(6)]
    assert found(spark, docs, items) == sorted(plain(docs, items))
