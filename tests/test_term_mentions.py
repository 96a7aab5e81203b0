"""Terms found by one automaton against a search term by term; the texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from signalworks.operators import term_mentions as tm
from signalworks.plans import recall_notices as rn


@pytest.mark.parametrize("characters", [tm.CHARACTERS_PER_LOT, 40])
def test_mentions_match_a_search_term_by_term(spark, characters):
    pick = random.Random(7)
    words = ["ab", "abc", "bc", "été", "x_1", "Ab", "no"]
    texts = [(at, pick.choice([" ", ", ", "\n"]).join(pick.choices(words, k=pick.randint(0, 25)))) for at in range(80)] + [(80, None), (None, "ab ab ab"), (3, "bc")]
    terms = ["ab", "ab ab", "ABC", "bc, no", "été", "b", "missing", "", None, "ab", "x_1 ab bc"]
    split = lambda text: re.findall(r"\w\w+", (text or "").lower())
    expected = Counter()
    for at, (text_id, text) in enumerate(texts):
        have = split(text)
        for term in {tuple(split(term)) for term in terms} - {()}:
            n = sum(tuple(have[i : i + len(term)]) == term for i in range(len(have)))
            if n:
                expected[text_id, " ".join(term), n] += 1
    given = spark.createDataFrame(texts, "id long, text string").repartition(3)
    found = tm.term_mentions(spark, given, spark.createDataFrame([(term,) for term in terms], "term string"), characters)
    assert Counter(map(tuple, found.collect())) == expected and len(expected) > 100


def test_class_terms_cover_every_reason(spark, sf001):
    rows = rn.recall_term_mentions(spark, sf001).collect()
    notices = rn.checked_notices(spark, sf001).where("reasons IS NULL").collect()
    split = lambda text: re.findall(r"\w\w+", text.lower())
    reasons = Counter(word for row in notices for word in set(split(row.reason_for_recall)))
    single = {row.term for row in rows if " " not in row.term}
    assert single == {word for word, n in reasons.items() if n >= rn.TERM_NOTICES}
    term = max(rows, key=lambda row: row.notices)
    texts = [split(f"{row.product_description} / {row.reason_for_recall}") for row in notices if row.recall_class == term.recall_class]
    assert (term.notices, term.mentions) == (sum(term.term in text for text in texts), sum(text.count(term.term) for text in texts))
