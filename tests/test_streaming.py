"""Stream jobs equal their batch definitions, whatever the micro-batch cut, including across a restart."""

import os

import pyarrow.parquet as pq
import pytest

from signalworks.streaming import epochs
from signalworks.streaming import meter_rollup as mr
from signalworks.streaming import page_view_ingest as pv
from signalworks.plans.page_views import PAGE_VIEW_QUARANTINE_SQL
from tests.oracle import assert_matches


def _split_input(src, name, out_dir, parts, order_col):
    """Cut a landed table into ``parts`` files in arrival order: one micro-batch per file."""
    t = pq.read_table(f"{src}/{name}.parquet").sort_by(order_col)
    os.makedirs(out_dir)
    n = t.num_rows
    for i in range(parts):
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), f"{out_dir}/part-{i:03d}.parquet")
    return t.schema


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_ingest_single_batch_matches_sql(spark, request, dataset, tmp_path):
    root = request.getfixturevalue(dataset)
    out = pv.page_view_stream_ingest(spark, root, str(tmp_path / "run"))
    assert_matches(out, pv.PAGE_VIEW_STREAM_INGEST_SQL, root)


def test_ingest_many_batches_and_restart(spark, odd, tmp_path):
    src = str(tmp_path / "in")
    _split_input(odd, "page_views", src, 6, "delivery_seq")
    schema = spark.read.parquet(f"{odd}/page_views.parquet").schema
    base = str(tmp_path / "run")
    files = sorted(os.listdir(src))
    staged = str(tmp_path / "staged")
    os.makedirs(staged)
    for f in files[:3]:
        os.link(f"{src}/{f}", f"{staged}/{f}")
    pv.run_ingest(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(staged), base)
    for f in files[3:]:
        os.link(f"{src}/{f}", f"{staged}/{f}")
    pv.run_ingest(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(staged), base)
    out = pv.accepted_events(spark, base)
    assert out.count() == out.select("delivery_seq").distinct().count()
    assert_matches(out, pv.PAGE_VIEW_STREAM_INGEST_SQL, odd)
    epochs = spark.read.parquet(f"{base}/deliveries").select("epoch").distinct().count()
    assert epochs == 6
    quarantined = pv.rejected_deliveries(spark, base)
    assert_matches(quarantined, PAGE_VIEW_QUARANTINE_SQL, odd)


def test_ingest_retry_of_an_epoch_is_idempotent(spark, sf001, tmp_path):
    base = str(tmp_path / "run")
    batch = spark.read.parquet(f"{sf001}/page_views.parquet")
    pv.ingest_batch(batch, 0, base)
    first = pv.accepted_events(spark, base).count()
    pv.ingest_batch(batch, 0, base)
    assert pv.accepted_events(spark, base).count() == first
    pv.ingest_batch(batch, 1, base)
    assert pv.accepted_events(spark, base).count() == first


def test_ingest_of_incomplete_keys_and_repeated_numbers(spark, tmp_path):
    schema = "delivery_seq long, batch_id int, project string, article string, access string, agent string, timestamp string, granularity string, views long"
    row = lambda seq, article, stamp="2024010100": (seq, 1, "p", article, "web", "user", stamp, "daily", 5)
    base = str(tmp_path)
    # Made up for the test: a key without article, a number delivered twice, deliveries without a number.
    first = [row(1, None), row(2, "a"), row(2, "a"), row(3, "a"), row(None, "a"), row(None, "b"), row(4, "c", None)]
    pv.ingest_batch(spark.createDataFrame(first, schema), 0, base)
    pv.ingest_batch(spark.createDataFrame([row(5, None), row(6, "a"), row(7, "b"), row(8, "c")], schema), 1, base)
    assert sorted(r["delivery_seq"] for r in pv.accepted_events(spark, base).collect()) == [2, 2, 7, 8]
    rejected = [(r["delivery_seq"], r["reasons"]) for r in pv.rejected_deliveries(spark, base).collect()]
    assert sorted(rejected, key=str) == sorted(
        [(seq, "duplicate_event") for seq in (1, 3, None, None, 5, 6)] + [(4, "bad_timestamp|duplicate_event")], key=str
    )
    state = spark.read.parquet(f"{base}/state").select("epoch", "delivery_seq", "article").collect()
    assert sorted(map(tuple, state), key=str) == sorted([(0, 1, None), (0, 2, "a"), (0, None, "b"), (0, 4, "c"), (1, 5, None), (1, 7, "b"), (1, 8, "c")], key=str)


def test_ingest_finds_first_deliveries_once(spark, sf001, monkeypatch, tmp_path):
    plans = []

    def write(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0])
        epochs.write_epoch(df, *args)

    monkeypatch.setattr(pv, "write_epoch", write)
    pv.ingest_batch(spark.read.parquet(f"{sf001}/page_views.parquet"), 0, str(tmp_path))
    assert len(plans) == 2 and not any(step in plan for plan in plans for step in ("Aggregate", "Join", "Window"))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_rollup_matches_sql_across_batches_and_restart(spark, request, dataset, tmp_path):
    root = request.getfixturevalue(dataset)
    src = str(tmp_path / "in")
    _split_input(root, "meter_minutes", src, 5, "reading_id")
    schema = spark.read.parquet(f"{root}/meter_minutes.parquet").schema
    base = str(tmp_path / "run")
    files = sorted(os.listdir(src))
    staged = str(tmp_path / "staged")
    os.makedirs(staged)
    for f in files[:2]:
        os.link(f"{src}/{f}", f"{staged}/{f}")
    mr.run_rollup(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(staged), base)
    for f in files[2:]:
        os.link(f"{src}/{f}", f"{staged}/{f}")
    mr.run_rollup(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(staged), base)
    assert_matches(mr.hourly_energy(spark, base), mr.METER_STREAM_ROLLUP_SQL, root)


def test_rollup_single_batch(spark, sf001, tmp_path):
    assert_matches(mr.meter_stream_hourly_rollup(spark, sf001, str(tmp_path / "run")), mr.METER_STREAM_ROLLUP_SQL, sf001)


def test_a_large_epoch_is_written_by_several_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(epochs, "ROWS_PER_FILE", 100)
    rows = spark.range(1000).selectExpr("id", "'accepted' AS outcome")
    # Otherwise Spark joins the parts of so small a table again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        epochs.write_epoch(rows, str(tmp_path), 0, ["outcome"], 1000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = list((tmp_path / "epoch=0" / "outcome=accepted").glob("*.parquet"))
    assert len(files) > 2 and max(pq.read_metadata(f).num_rows for f in files) < 900
    assert spark.read.parquet(str(tmp_path)).count() == 1000
