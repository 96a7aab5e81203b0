"""Closest rows by weighted terms against a dense product, over several blocks and slices."""

import numpy as np
import pytest

from signalworks.operators import term_neighbors


@pytest.mark.parametrize("rare", [0, 20, 10_000])
def test_closest_in_several_blocks(spark, monkeypatch, rare):
    monkeypatch.setattr(term_neighbors, "POSTINGS_PER_TASK", 2000)
    rng = np.random.default_rng(3)
    dense = rng.random((1500, 40)) * (rng.random((1500, 40)) < rng.random(40) / 4)
    dense[:, 0] = 0.5
    dense[7] = dense[3]
    rows = [(f"r{at:04d}", f"t{term}", float(dense[at, term])) for at, term in zip(*np.nonzero(dense))]
    postings = spark.createDataFrame(rows, "id string, term string, weight double")
    got = term_neighbors.closest(spark, postings, postings, postings.select("term").distinct(), 3, rare, others_only=True).collect()
    scores = np.round(dense @ dense.T, 12)
    np.fill_diagonal(scores, -1)
    order = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    assert {(r["query"], r["rank"]): r["reference"] for r in got} == {
        (f"r{at:04d}", place + 1): f"r{order[at, place]:04d}" for at in range(1500) for place in range(3)
    }
    assert all(abs(r["score"] - scores[int(r["query"][1:]), int(r["reference"][1:])]) < 1e-11 for r in got)


def test_a_common_term_makes_no_table_of_pairs(spark):
    postings = spark.range(3000).selectExpr("id", "'common' AS term", "1.0D AS weight")
    found = term_neighbors.closest(spark, postings, postings, postings.select("term").distinct(), 2, others_only=True)
    assert found.count() == 6000
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_blocks_of_one_table_meet_once(spark, monkeypatch):
    monkeypatch.setattr(term_neighbors, "POSTINGS_PER_TASK", 100)
    # Rows without an id are left out; blocks without rows meet nobody.
    postings = spark.range(1000).selectExpr("nullif(id % 7, 0) AS id", "concat('t', id div 7 % 50) AS term", "1.0D + id % 3 AS weight").distinct().dropDuplicates(["id", "term"])
    postings = postings.localCheckpoint()
    terms = postings.select("term").distinct()
    once = term_neighbors.closest(spark, postings, postings, terms, 3, others_only=True)
    apart = term_neighbors.closest(spark, postings, postings.select("*"), terms, 3, others_only=True)
    assert sorted(once.collect()) == sorted(apart.collect()) and once.count() == 18
    assert "CoGroup" not in once._jdf.queryExecution().optimizedPlan().toString()
