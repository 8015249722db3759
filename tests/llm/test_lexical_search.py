"""Ranked search against a plain scoring of every document, on made-up texts with odd cases."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tidepool.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top=10):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, held) for doc_id, held in counted if held]
    n_docs, length = len(counted), sum(sum(held.values()) for _, held in counted)
    holders = Counter(term for _, held in counted for term in held)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, held in counted:
            m = 25 + 75 * sum(held.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * held[t] // (1000 * held[t] + 8 * m)) for t in terms(text) if held[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    words = ["The", "the", "ÜBER", "über", "naïve", "x1", "1", "don't", "a_b", "中文", "cat", "CAT-dog", "end."]
    words += ["".join(rng.choices("abcd", k=3)) for _ in range(60)]
    docs = [(i, rng.choice([" ", "\n", "  ", " "]).join(rng.choices(words, k=rng.randrange(0, 60)))) for i in range(80)]
    docs += [(80, None), (81, ""), (82, "..."), (83, docs[0][1]), (84, docs[0][1]), (None, docs[1][1]), (85, "cat " * 3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(25)]
    return docs, [*items, (30, None), (31, "?"), (32, "nowhere"), (33, "cat cat cat")]


@pytest.mark.parametrize("block_terms", [lexical_search.BLOCK_TERMS, 20])
def test_search_matches_plain_scoring(spark, tables, block_terms):
    docs, items = tables
    got = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                spark.createDataFrame([*items, items[0]], "item_id long, text string"), block_terms=block_terms)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items)


def test_search_over_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).isEmpty() and lexical_search.search(docs, items.limit(0)).isEmpty()
