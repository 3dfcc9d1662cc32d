"""Ranked search against scores worked out one document at a time. All texts are made up for the test."""

import collections
import math
import os
import random
import re

import pytest

from cloudtally.llm import lexical_search, queries
from cloudtally.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(documents, items, most=10):
    """Every document scored for every item."""
    counted = [(doc_id, collections.Counter(_terms(text))) for doc_id, text in documents]
    total = sum(1 for _, c in counted if c)
    words = sum(c.total() for _, c in counted)
    holding = collections.Counter(t for _, c in counted for t in c)
    out = []
    for item, terms in items.items():
        scores = []
        for doc_id, c in counted:
            score = 0
            for t in terms & c.keys():
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                longer = 100 - 90 + (90 * c.total() * total) // words
                score += weight * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * longer))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once, query_words", [(2_000_000, 1_000_000), (60, 8)])
def test_search_matches_brute_force(spark, monkeypatch, at_once, query_words):
    monkeypatch.setattr(lexical_search, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "QUERY_WORDS", query_words)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    texts = [None, "", " .,! ", "É é W1\x00w2", "w0 " * 4000, "the of"]
    texts += [" ".join(rng.choices(words, weights, k=rng.randint(1, 40))) for _ in range(300)]
    texts += texts[-40:]  # ties
    items = [(1, "w0 w1 w5 W40"), (2, None), (3, ""), (4, "w59, w58; w57"), (5, "unseen words"), (5, "w3 w3"), (6, "é of")]
    terms = collections.defaultdict(set)
    for item, text in items:
        terms[item] |= set(_terms(text))
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, rank string")
    got = search(documents.repartition(7), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(tuple(r) for r in got.collect()) == ranked(list(enumerate(texts)), terms)


def test_empty_tables_give_no_rows(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = documents.selectExpr("doc_id AS item_id", "text")
    assert search(documents, items.limit(0)).count() == 0
    assert search(documents.limit(0), items).count() == 0


def test_query_ranks_documents_for_every_item(spark, data_root):
    folder = os.path.join(data_root, "odd")
    documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    want = ranked(documents, {r["item_id"]: set(_terms(r["text"])) for r in items})
    assert sorted(tuple(r) for r in queries.benchmark_search(spark, folder).collect()) == want
