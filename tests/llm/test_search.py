"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re

from conftest_llm import ODD
from pyspark.sql import functions as F

from pitseq.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute(docs, items, k):
    held = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(1 for _, t in held if t), sum(len(t) for _, t in held)
    out = []
    for item, text in items:
        scored = []
        for doc, words in held:
            score = 0
            for term in set(terms(text)):
                if tf := words.count(term):
                    df = sum(1 for _, w in held if term in w)
                    m = 10 + 90 * len(words) * n_docs // total
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()), key=str)


def test_equals_scoring_everything(spark, corpus, monkeypatch):
    random.seed(7)
    words = [f"w{i}" for i in range(40)] + ["Ünï", "ΣΑ", "the", "the", "the", "The"]
    docs = [(i, " ".join(random.choices(words, k=random.choice([1, 5, 5, 5, 30, 200])))) for i in range(300)]
    docs += [(i, "same words here the w1") for i in range(1000, 1040)] + [(r[0], r[1]) for r in ODD]
    items = [(i, " ".join(random.choices(words, k=random.choice([1, 3, 12])))) for i in range(25)]
    items += [(100, None), (101, ""), (102, "nowhere to be found"), (103, "same same words")]
    table = spark.createDataFrame(items, "item_id bigint, text string").withColumn("doc_id", F.lit("x"))
    expected = brute(docs, items, 10)
    assert found(search.best_documents(corpus(docs), table)) == expected
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 7)
    assert found(search.best_documents(corpus(docs), table)) == expected


def test_visits_stop_only_where_nothing_can_change():
    import numpy as np

    rng = np.random.default_rng(1)
    size, vocabulary = 5000, 30
    m = rng.integers(10, 600, size)
    tf = rng.integers(0, 6, (size, vocabulary)) * (rng.random((size, vocabulary)) < 0.2)
    doc, term = np.nonzero(tf)
    weights = rng.integers(0, 9000, vocabulary)
    index = search.Strata(np.arange(size), m, doc, term, tf[doc, term], weights)
    none = np.array([], dtype=np.int64)
    for _ in range(20):
        query = np.unique(rng.integers(0, vocabulary, 6))
        scores = (weights[query] * (10**9 * tf[:, query] // (1000 * np.maximum(tf[:, query], 1) + 8 * m[:, None]))).sum(1)
        top = np.lexsort((np.arange(size), -scores))[:10]
        best = index.search(query, (none, none), 10)
        assert best[1].tolist() == top.tolist() and best[0].tolist() == scores[top].tolist()


def test_empty_tables(spark, corpus):
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    docs = corpus([(1, "a b")])
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0
    assert search.best_documents(docs, items).count() == 1
