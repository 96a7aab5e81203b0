"""Tag suggestions are judged on the latest questions, held out by time."""

from signalworks.plans import tag_model as tm


def test_suggestions_beat_commonest_tag(spark, sf001):
    out, labels = tm.tag_suggestions(spark, sf001)
    assert len(labels) == 12
    rows = out.collect()
    assert rows and all(len(r["suggested"]) <= 3 and set(r["suggested"]) <= set(labels) for r in rows)
    m = tm.tag_suggestion_metrics(out, labels).first()
    assert m["precision_at_3"] > m["commonest_tag_share"], m


def test_quarantined_questions_take_no_part(spark, tmp_path):
    """A question with a body that is too long has valid tags, but is not in the bridge."""
    rows = [(1, 1000, "t", "<p>short text</p>", ["a"]), (2, 2000, "t", "<p>" + "long " * 8000 + "</p>", ["a"]), (3, 3000, "t", "<p>no tags</p>", [])]
    spark.createDataFrame(rows, "question_id long, creation_date long, title string, body string, tags array<string>").write.parquet(f"{tmp_path}/questions.parquet")
    assert [row.question_id for row in tm.tagged_questions(spark, str(tmp_path)).collect()] == [1]


def test_time_split_is_ordered(spark, sf001):
    q = tm.tagged_questions(spark, sf001)
    bounds = {r["split"]: (r["lo"], r["hi"]) for r in q.groupBy("split").agg(
        __import__("pyspark.sql.functions", fromlist=["min"]).min("creation_date").alias("lo"),
        __import__("pyspark.sql.functions", fromlist=["max"]).max("creation_date").alias("hi")).collect()}
    assert bounds["train"][1] <= bounds["calibration"][0] <= bounds["calibration"][1] <= bounds["test"][0]


def test_label_metrics_and_selective_policy(spark, sf001):
    scored, labels = tm.score_tags(spark, sf001)
    m = tm.tag_label_metrics(scored, labels).first()
    assert 0.0 <= m["macro_f1"] <= 1.0 and 0.0 <= m["micro_f1"] <= 1.0 and 0.0 <= m["brier"] <= 1.0
    policy = tm.selective_policy(tm.suggest(scored, labels)).orderBy("min_top_probability").collect()
    assert [r["min_top_probability"] for r in policy] == [0.35, 0.50, 0.65, 0.80]
    assert all(a["coverage"] >= b["coverage"] for a, b in zip(policy, policy[1:]))
