"""Latent recommender: same top ten as a dense NumPy truncated SVD, unseen films only, and hit rate near the baseline."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalworks.plans import film_latent as fl


def _write_tables(spark, root):
    # Made-up catalogue and ratings for the test.
    rnd = random.Random(5)
    films = [(f, f"Film {f}", "Drama|Comedy" if f % 2 else "Action") for f in range(1, 31)]
    ratings = []
    for u in range(1, 26):
        for f in rnd.sample(range(1, 31), 22):
            ratings.append((u, f, float(rnd.choice([1, 2, 3, 3.5, 4, 4.5, 5])), 1_600_000_000 + rnd.randrange(10**6)))
    spark.createDataFrame(films, "film_id bigint, title string, genres string").write.parquet(f"{root}/films.parquet")
    spark.createDataFrame(ratings, "user_id bigint, film_id bigint, rating double, rated_at bigint").write.parquet(f"{root}/ratings.parquet")


@pytest.mark.parametrize("films,users", [(8192, 2048), (7, 5)])
def test_matches_dense_svd(spark, tmp_path, monkeypatch, films, users):
    """Also where users and films meet in many small blocks."""
    monkeypatch.setattr(fl, "FILMS_PER_BLOCK", films)
    monkeypatch.setattr(fl, "USERS_PER_PART", users)
    root = str(tmp_path / "data")
    _write_tables(spark, root)
    got = fl.latent_recommendations(spark, root, k=10, factors=4).orderBy("user_id", "rank").collect()
    from signalworks.plans.films import rating_user_holdout
    train = rating_user_holdout(spark, root).filter(F.col("split") == "train").toPandas()
    held = rating_user_holdout(spark, root).filter(F.col("split") == "holdout").select("user_id").toPandas()["user_id"]
    films = np.arange(1, 31)
    users = sorted(train["user_id"].unique())
    a = np.zeros((len(users), len(films)))
    for r in train.itertuples():
        a[users.index(r.user_id), r.film_id - 1] = max(a[users.index(r.user_id), r.film_id - 1], min(max((r.rating - 2.5) / 2.5, 0), 1))
    _, _, vt = np.linalg.svd(a, full_matrices=False)
    v = vt[:4].T
    scores = a @ v @ v.T
    pos = np.array([((train.film_id == f) & (train.rating >= 4)).sum() for f in films], dtype=float)
    novelty = -np.log2((pos + 1) / (pos.sum() + len(films)))
    scale = lambda x: (x - x.min()) / (x.max() - x.min()) if x.max() > x.min() else np.zeros_like(x)
    want = {}
    for u in held:
        seen = set(train.loc[train.user_id == u, "film_id"])
        cand = np.array([f for f in films if f not in seen])
        i = users.index(u)
        final = 0.75 * scale(scores[i, cand - 1]) + 0.25 * scale(novelty[cand - 1])
        want[u] = [int(cand[j]) for j in np.lexsort((cand, -final))[:10]]
    have = {}
    for r in got:
        have.setdefault(r["user_id"], []).append(r["film_id"])
    assert have == want


def test_hit_rate_near_baseline(spark, sf001):
    report = {r["model"]: r for r in fl.recommendation_report(spark, sf001).collect()}
    assert report["latent"]["hit_rate"] >= report["most_popular"]["hit_rate"] - 0.02, report


def test_matches_dense_svd_where_tasks_share_the_films(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fl, "BLOCKS_PER_TASK", 2)
    test_matches_dense_svd(spark, tmp_path, monkeypatch, 7, 5)


def test_users_meet_films_without_exchange(spark, tmp_path):
    """Pairs grow with users times films, so they must not be sent from task to task."""
    for name, count in ("part", 3), ("block", 4):
        spark.range(count).withColumnRenamed("id", name).write.parquet(f"{tmp_path}/{name}")
    met = fl.meetings(*(spark.read.parquet(f"{tmp_path}/{name}") for name in ("part", "block")))
    assert {tuple(row) for row in met.collect()} == {(part, block) for part in range(3) for block in range(4)}
    assert "Exchange" not in met._jdf.queryExecution().executedPlan().toString()
