"""Exact top-k character TF-IDF cosine between query names and a reference index.

A name is indexed as three views joined by " | ": its cleaned form, its
sorted tokens and its acronym, so token order and abbreviations still share
grams. Grams are character 3- to 5-grams inside each space-padded word,
weighted by sublinear TF-IDF fitted on the reference and L2-normalised (a
query keeps only grams the reference knows).

Names are compared in blocks, which hand on only each query's best matches, so a
gram shared by every name never produces a table of all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalworks.operators.term_neighbors import closest
from signalworks.operators.text_features import char_grams


def view_grams(view: Column) -> Column:
    return char_grams(F.filter(F.split(view, " "), lambda t: t != ""))


def fit_index(ref: DataFrame, id_col: str, view_col: str) -> tuple[DataFrame, DataFrame]:
    """Postings (id, gram, w) of the reference and gram statistics (gram, idf, df, max_w)."""
    tf = ref.select(id_col, F.explode(view_grams(F.col(view_col))).alias("gram")).groupBy(id_col, "gram").agg(
        F.count(F.lit(1)).alias("tf")
    )
    n = ref.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    df = tf.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    idf = df.withColumn("_one", F.lit(1)).join(F.broadcast(n), "_one").select(
        "gram", "df", (F.log((1 + F.col("_n")) / (1 + F.col("df"))) + 1).alias("idf")
    )
    raw = tf.join(idf, "gram").select(id_col, "gram", ((1 + F.log("tf")) * F.col("idf")).alias("w"))
    norm = raw.groupBy(id_col).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    postings = raw.join(norm, id_col).select(id_col, "gram", (F.col("w") / F.col("_norm")).alias("w"))
    stats = postings.groupBy("gram").agg(F.max("w").alias("max_w")).join(idf, "gram")
    return postings, stats


def query_vectors(queries: DataFrame, qid: str, view_col: str, stats: DataFrame) -> DataFrame:
    """Query postings (qid, gram, wq) over grams known to the reference, L2-normalised."""
    tf = queries.select(qid, F.explode(view_grams(F.col(view_col))).alias("gram")).groupBy(qid, "gram").agg(
        F.count(F.lit(1)).alias("tf")
    )
    raw = tf.join(stats.select("gram", "idf"), "gram").select(qid, "gram", ((1 + F.log("tf")) * F.col("idf")).alias("w"))
    norm = raw.groupBy(qid).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    return raw.join(norm, qid).select(qid, "gram", (F.col("w") / F.col("_norm")).alias("wq"))


def top_k_matches(qvec: DataFrame, postings: DataFrame, stats: DataFrame, qid: str, id_col: str, k: int,
                  rare_df: int) -> DataFrame:
    """(qid, rank, id, score) for the exact top ``k`` reference names of every query with a known gram.

    Grams in at most ``rare_df`` of the names compared at a time are looked up one by one, the others multiplied as a matrix.
    """
    queries = qvec.select(F.col(qid).alias("id"), F.col("gram").alias("term"), F.col("wq").alias("weight"))
    references = postings.select(F.col(id_col).alias("id"), F.col("gram").alias("term"), F.col("w").alias("weight"))
    return closest(qvec.sparkSession, queries, references, stats.select(F.col("gram").alias("term")), k, rare_df).select(
        F.col("query").alias(qid), "rank", F.col("reference").alias(id_col), "score"
    )


def best_two(matches: DataFrame, qid: str, id_col: str) -> DataFrame:
    """Per query: best id and score and margin = best score minus the runner-up (0 when there is none)."""
    return matches.groupBy(qid).agg(
        F.max(F.when(F.col("rank") == 1, F.col(id_col))).alias("best_id"),
        F.max(F.when(F.col("rank") == 1, F.col("score"))).alias("score"),
        F.coalesce(F.max(F.when(F.col("rank") == 2, F.col("score"))), F.lit(0.0)).alias("_second"),
    ).withColumn("margin", F.col("score") - F.col("_second")).drop("_second")
