"""Byte-balanced shards against a plain prefix sum; all texts are made up for the tests."""

from pyspark.sql import functions as F

from signalworks.llm import balanced_shards


def rows():
    sizes = [0, 1, 3, 5000, 40, 40, 40] * 60
    found = [(at, "é" * size, "clash") for at, size in enumerate(sizes)]
    return found + [(None, None, None), (None, None, None), (7, "twice", "a"), (7, "twice", "a"), (900, "", None)]


def placed(spark, source, shards):
    found = balanced_shards.with_shards(spark, source, balanced_shards.text_size(F.col("text")), shards)
    return found, found.collect()


def test_shards_are_contiguous_gapless_and_near_equal(spark):
    source = spark.createDataFrame(rows(), "doc_id long, text string, part string").coalesce(4).cache()
    found, result = placed(spark, source, 9)
    assert found.columns == ["doc_id", "text", "part", "size", "shard", "slot"] and len(result) == len(rows())
    order = source.collect()
    back = sorted(result, key=lambda row: (row.shard, row.slot))
    assert [tuple(row)[:3] for row in back] == [tuple(row) for row in order]
    total, before = sum(len((row.text or "").encode()) + 8 for row in order), 0
    for row in back:
        assert row.size == len((row.text or "").encode()) + 8
        assert row.shard == min(8, (2 * before + row.size) * 9 // (2 * total))
        before += row.size
    for shard in range(9):
        own = [row for row in back if row.shard == shard]
        assert [row.slot for row in own] == list(range(len(own)))
        assert abs(sum(row.size for row in own) - total / 9) <= 10_008


def test_clashing_columns_are_replaced_and_empty_tables_stay_empty(spark):
    source = spark.createDataFrame([(1, "a", "old", "old"), (2, None, None, None)], "doc_id long, text string, Shard string, size string")
    found, result = placed(spark, source, 3)
    assert found.columns == ["doc_id", "text", "size", "shard", "slot"]
    assert sorted((row.doc_id, row.size) for row in result) == [(1, 9), (2, 8)]
    assert placed(spark, source.limit(0), 3)[1] == []


def test_one_row_may_outweigh_many_shards(spark):
    source = spark.createDataFrame([(1, "a"), (2, "b" * 10_000), (3, "c")], "doc_id long, text string").coalesce(1)
    assert {row.doc_id: row.shard for row in placed(spark, source, 24)[1]} == {1: 0, 2: 12, 3: 23}


def test_no_python_in_the_plan(spark):
    source = spark.createDataFrame(rows(), "doc_id long, text string, part string")
    plan = balanced_shards.with_shards(spark, source, F.lit(1), 4)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
