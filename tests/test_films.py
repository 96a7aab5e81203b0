import pytest

from signalworks.plans import films as fm
from tests.oracle import assert_matches

CASES = [
    (fm.rating_reference_check, fm.RATING_REFERENCE_CHECK_SQL),
    (fm.film_features, fm.FILM_RATING_PRODUCT_SQL),
    (fm.rating_user_holdout, fm.RATING_USER_HOLDOUT_SQL),
    (fm.film_most_popular_baseline, fm.FILM_MOST_POPULAR_SQL),
    (fm.film_cold_start, fm.FILM_COLD_START_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert assert_matches(job(spark, root), sql, root) > 0


def test_product_publishes(spark, odd, tmp_path):
    paths = fm.publish_film_ratings(spark, odd, str(tmp_path / "run"))
    assert "gold" in paths
    reasons = {r["reason"] for r in spark.read.parquet(paths["quarantine"]).select("reason").distinct().collect()}
    assert reasons <= {"orphan_film", "rating_out_of_range"} and reasons


def test_features_that_lost_ratings_are_withheld(spark, odd, tmp_path, monkeypatch):
    whole = fm.film_features
    monkeypatch.setattr(fm, "film_features", lambda *given: whole(*given).where("n_ratings = 0"))
    paths = fm.publish_film_ratings(spark, odd, str(tmp_path / "run"))
    assert "gold" not in paths and not (tmp_path / "run" / "gold").exists()
