"""Film ratings: referential checks, per-film features, holdout splits and recommendation baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.operators.publish import publish_checked, write_layers
from signalworks.session import run_dir
from signalworks.sources.tables import read_table

RATING_RANGE = (0.5, 5.0)
POSITIVE = 4.0
MIN_USER_RATINGS = 20
TOP_K = 10
NO_GENRES = "(no genres listed)"
COLD_START_GENRES = ("Comedy", "Drama")
RATING_COLS = ["user_id", "film_id", "rated_at", "rating"]


def film_genres(films: DataFrame) -> DataFrame:
    """Films with ``genres`` as a sorted array of names (empty for the no-genre marker)."""
    names = F.array_sort(F.split(F.col("genres"), r"\|"))
    return films.select(
        "film_id", "title", F.when(F.col("genres") == NO_GENRES, F.array().cast("array<string>")).otherwise(names).alias("genres")
    )


def distinct_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating events with exact repeats removed."""
    return read_table(spark, root, "ratings").select(*RATING_COLS).dropDuplicates(RATING_COLS)


def rating_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rating rows, each flagged as an orphan when its film is not in the catalogue."""
    films = read_table(spark, root, "films").select(F.col("film_id").alias("_known")).distinct()
    r = distinct_ratings(spark, root)
    return r.join(films, r.film_id == films._known, "left").select(*RATING_COLS, F.col("_known").isNull().alias("orphan"))


def valid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ratings in range whose film exists (a semi join against the catalogue)."""
    films = read_table(spark, root, "films").select("film_id")
    r = distinct_ratings(spark, root).filter(F.col("rating").between(*RATING_RANGE))
    return r.join(films, "film_id", "left_semi").select(*RATING_COLS)


def film_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-film rating features; ratings are aggregated before the catalogue join."""
    valid = valid_ratings(spark, root)
    per_film = valid.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("rating") >= POSITIVE).alias("positives"),
    )
    totals = valid.agg(F.count(F.lit(1)).alias("total_valid"), F.count_if(F.col("rating") >= POSITIVE).alias("total_positives"))
    films = film_genres(read_table(spark, root, "films"))
    joined = films.join(per_film, "film_id", "left").withColumn("_one", F.lit(1)).join(
        F.broadcast(totals.withColumn("_one", F.lit(1))), "_one"
    )
    positives = F.coalesce(F.col("positives"), F.lit(0))
    share = F.greatest(F.try_divide(positives, F.col("total_positives")), F.try_divide(F.lit(1), F.col("total_valid")))
    return joined.select(
        "film_id",
        "title",
        "genres",
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
        F.coalesce("n_users", F.lit(0)).alias("n_users"),
        "mean_rating",
        positives.alias("positives"),
        (-F.log2(share)).alias("novelty"),
    )


def publish_film_ratings(spark: SparkSession, root: str, base: str | None = None) -> dict[str, str]:
    """Quarantine orphan and out-of-range ratings, then write gold if every valid rating belongs to exactly one of its films."""
    base = base or run_dir(spark, "film_rating_product")
    checked = rating_reference_check(spark, root)
    reason = F.when(F.col("orphan"), F.lit("orphan_film")).when(
        ~F.coalesce(F.col("rating").between(*RATING_RANGE), F.lit(False)), F.lit("rating_out_of_range")
    )
    quarantine = checked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    paths = write_layers({"quarantine": quarantine}, base)
    rated, films = valid_ratings(spark, root).count(), read_table(spark, root, "films").count()
    checks = [
        ("one_row_per_film", (F.count(F.lit(1)) == films) & (F.count_distinct("film_id") == films), F.count(F.lit(1))),
        ("referential_integrity", F.coalesce(F.sum("n_ratings"), F.lit(0)) == rated, F.sum("n_ratings")),
    ]
    return paths | publish_checked(spark, film_features(spark, root), base, "gold", checks)


def film_rating_product(spark: SparkSession, root: str) -> DataFrame:
    """Publish per-film rating features and return them."""
    paths = publish_film_ratings(spark, root)
    if "gold" in paths:
        return spark.read.parquet(paths["gold"])
    return film_features(spark, root).limit(0)


def rating_user_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Each active user's latest positive rating is held out; every other valid rating trains.

    Per-user facts come from one aggregation joined back on ``user_id``, so a
    heavy user is spread by the skew-aware join rather than one window task.
    """
    valid = valid_ratings(spark, root)
    latest_positive = F.max(F.when(F.col("rating") >= POSITIVE, F.struct("rated_at", "film_id", "rating")))
    users = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), latest_positive.alias("_h"))
    users = users.filter((F.col("_n") >= MIN_USER_RATINGS) & F.col("_h").isNotNull())
    joined = valid.join(users, "user_id", "left")
    is_holdout = (
        F.col("_h").isNotNull()
        & (F.col("rated_at") == F.col("_h.rated_at"))
        & (F.col("film_id") == F.col("_h.film_id"))
        & (F.col("rating") == F.col("_h.rating"))
    )
    return joined.select(*RATING_COLS, F.when(is_holdout, F.lit("holdout")).otherwise(F.lit("train")).alias("split"))


def popularity_ranking(train: DataFrame, films: DataFrame) -> DataFrame:
    """Catalogue ranked by training positives (descending), then film id: one row per film."""
    pop = train.filter(F.col("rating") >= POSITIVE).groupBy("film_id").agg(F.count(F.lit(1)).alias("popularity"))
    ranked = films.select("film_id").distinct().join(pop, "film_id", "left").withColumn("popularity", F.coalesce("popularity", F.lit(0)))
    order = Window.orderBy(F.col("popularity").desc(), F.col("film_id").asc())
    return ranked.withColumn("global_rank", F.row_number().over(order))


def film_most_popular_baseline(spark: SparkSession, root: str, k: int = TOP_K, splits: DataFrame | None = None) -> DataFrame:
    """The ``k`` most popular films each holdout user has not rated in training.

    A user's answer lies within the first k + (films the user rated) global
    ranks, so each user is expanded to only that many candidate ranks: work
    grows with the ratings, never with users x films. ``splits`` are the rows of
    ``rating_user_holdout``, if they are already at hand.
    """
    splits = splits if splits is not None else rating_user_holdout(spark, root)
    train = splits.filter(F.col("split") == "train")
    ranking = popularity_ranking(train, read_table(spark, root, "films"))
    rated = train.select("user_id", "film_id").distinct()
    users = splits.filter(F.col("split") == "holdout").select("user_id").distinct()
    reach = users.join(rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rated")), "user_id", "left").select(
        "user_id", F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce("_rated", F.lit(0)))).alias("global_rank")
    )
    candidates = reach.join(ranking, "global_rank").join(rated, ["user_id", "film_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("global_rank"))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "user_id", F.col("rank").cast("int"), "film_id", "popularity"
    )


def film_cold_start(spark: SparkSession, root: str, genres: tuple[str, ...] = COLD_START_GENRES, k: int = TOP_K) -> DataFrame:
    """Films for a new user from preferred genres: most shared genres, then log popularity."""
    films = film_genres(read_table(spark, root, "films"))
    pop = valid_ratings(spark, root).groupBy("film_id").agg(F.count(F.lit(1)).alias("popularity"))
    wanted = F.array(*[F.lit(g) for g in genres])
    scored = (
        films.withColumn("matches", F.size(F.array_intersect("genres", wanted)).cast("int"))
        .filter(F.col("matches") >= 1)
        .join(pop, "film_id", "left")
        .withColumn("popularity", F.coalesce("popularity", F.lit(0)))
    )
    order = Window.orderBy(F.col("matches").desc(), F.log1p("popularity").desc(), F.col("film_id").asc())
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "film_id", "matches", "popularity"
    )


_DISTINCT = "(SELECT DISTINCT user_id, film_id, rated_at, rating FROM ratings)"
_VALID = f"(SELECT * FROM {_DISTINCT} d WHERE rating BETWEEN 0.5 AND 5 AND film_id IN (SELECT film_id FROM films))"

RATING_REFERENCE_CHECK_SQL = f"""
SELECT user_id, film_id, rated_at, rating, film_id NOT IN (SELECT film_id FROM films) AS orphan FROM {_DISTINCT}
"""

FILM_RATING_PRODUCT_SQL = f"""
WITH v AS {_VALID},
p AS (SELECT film_id, count(*) AS n, count(DISTINCT user_id) AS u, avg(rating) AS m, count(*) FILTER (WHERE rating >= 4) AS pos
      FROM v GROUP BY film_id),
t AS (SELECT count(*) AS tv, count(*) FILTER (WHERE rating >= 4) AS tp FROM v)
SELECT f.film_id, f.title,
       CASE WHEN f.genres = '(no genres listed)' THEN []::VARCHAR[] ELSE list_sort(string_split(f.genres, '|')) END AS genres,
       coalesce(p.n, 0) AS n_ratings, coalesce(p.u, 0) AS n_users, p.m AS mean_rating, coalesce(p.pos, 0) AS positives,
       -log2(CASE WHEN t.tp > 0 AND coalesce(p.pos, 0) / t.tp > 1.0 / t.tv THEN coalesce(p.pos, 0) / t.tp
                  WHEN t.tv > 0 THEN 1.0 / t.tv END) AS novelty
FROM films f LEFT JOIN p USING (film_id) CROSS JOIN t
"""

RATING_USER_HOLDOUT_SQL = f"""
WITH v AS {_VALID},
u AS (SELECT user_id, count(*) AS n FROM v GROUP BY user_id),
h AS (SELECT user_id, film_id, rated_at, rating,
             row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, film_id DESC, rating DESC) AS rk
      FROM v WHERE rating >= 4)
SELECT v.user_id, v.film_id, v.rated_at, v.rating,
       CASE WHEN h.rk = 1 AND u.n >= 20 THEN 'holdout' ELSE 'train' END AS split
FROM v JOIN u USING (user_id)
LEFT JOIN h ON h.user_id = v.user_id AND h.film_id = v.film_id AND h.rated_at = v.rated_at AND h.rating = v.rating AND h.rk = 1
"""

FILM_MOST_POPULAR_SQL = f"""
WITH s AS ({RATING_USER_HOLDOUT_SQL}),
tr AS (SELECT * FROM s WHERE split = 'train'),
pop AS (SELECT f.film_id, count(tr.film_id) FILTER (WHERE tr.rating >= 4) AS popularity
        FROM (SELECT DISTINCT film_id FROM films) f LEFT JOIN tr USING (film_id) GROUP BY f.film_id),
us AS (SELECT DISTINCT user_id FROM s WHERE split = 'holdout'),
c AS (SELECT us.user_id, pop.film_id, pop.popularity FROM us CROSS JOIN pop
      WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.user_id = us.user_id AND tr.film_id = pop.film_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY popularity DESC, film_id ASC) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, film_id, popularity FROM r WHERE rank <= 10
"""

FILM_COLD_START_SQL = f"""
WITH v AS {_VALID},
p AS (SELECT film_id, count(*) AS popularity FROM v GROUP BY film_id),
f AS (SELECT film_id, CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS g FROM films),
m AS (SELECT f.film_id, CAST(len(list_distinct(list_intersect(f.g, ['Comedy', 'Drama']))) AS INTEGER) AS matches,
             coalesce(p.popularity, 0) AS popularity FROM f LEFT JOIN p USING (film_id)),
r AS (SELECT *, row_number() OVER (ORDER BY matches DESC, ln(1 + popularity) DESC, film_id ASC) AS rank FROM m WHERE matches >= 1)
SELECT CAST(rank AS INTEGER) AS rank, film_id, matches, popularity FROM r WHERE rank <= 10
"""
