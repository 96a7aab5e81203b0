"""Ranked search against a plain scan of all texts; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from signalworks.llm import lexical_search

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(items, documents, top):
    counts = [(doc, Counter(words(text))) for doc, text in documents]
    counts = [(doc, found) for doc, found in counts if found]
    n, total = len(counts), sum(sum(found.values()) for _, found in counts)
    held = Counter(word for _, found in counts for word in found)
    for item, text in items:
        scores = []
        for at, (doc, found) in enumerate(counts):
            m, score = 25 + 75 * sum(found.values()) * n // total, 0
            for word in words(text):
                if found[word]:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * held[word] + 1)))
                    score += w * (10**9 * found[word] // (1000 * found[word] + 8 * m))
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        for rank, (score, no_id, doc) in enumerate(sorted(scores)[:top], 1):
            yield item, rank, None if no_id else doc, -score


def tables():
    pick = random.Random(3)
    vocabulary = ["".join(pick.choice("abcÄß9") for _ in range(pick.randint(1, 5))) for _ in range(400)]
    weights = [1 / (at + 1) for at in range(len(vocabulary))]
    text = lambda size: pick.choice([" ", "\n", ", ", "_"]).join(pick.choices(vocabulary, weights, k=size))
    documents = [(doc, text(pick.randint(1, 80))) for doc in range(700)]
    documents += [(700 + at, documents[at][1].upper()) for at in range(40)]
    documents += [(None, documents[5][1]), (None, None), (9, ""), (9, "a b a"), (10, "..."), (11, "word " * 3000)]
    items = [(item, text(pick.randint(1, 30))) for item in range(25)] + [(3, "a"), (None, documents[5][1]), (50, None), (51, ""), (52, "nothing-knows-this"), (53, "a a a b")]
    return items, documents


@pytest.mark.parametrize("words_per_lot", [lexical_search.WORDS_PER_LOT, 150])
def test_best_documents_match_a_full_scan(spark, monkeypatch, words_per_lot):
    """Also with items searched in several lots, and with blocks so small that each owner leaves documents behind."""
    monkeypatch.setattr(lexical_search, "DOCUMENTS_PER_BLOCK", 200)
    items, documents = tables()
    given = spark.createDataFrame([(doc, text, 1, "x") for doc, text in documents], "doc_id long, text string, row int, n string").repartition(5)
    found = lexical_search.search(spark, spark.createDataFrame(items, "item_id long, text string"), given, 10, words_per_lot)
    key = lambda row: (row[0] is None, row[0] or 0, row[1], row[3], row[2] or 0)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(items, documents, 10), key=key)


def test_empty_tables_find_nothing(spark):
    items, documents = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert lexical_search.search(spark, items.limit(0), documents).count() == 0
    assert lexical_search.search(spark, items, documents.limit(0)).count() == 0
    assert [tuple(row)[:3] for row in lexical_search.search(spark, items, documents).collect()] == [(1, 1, 1)]
