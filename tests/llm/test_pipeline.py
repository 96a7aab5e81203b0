"""The corpus pipeline on a small table with odd rows; all texts are made up for the tests."""

import random

import numpy as np

import corpus_pipeline
from signalworks.llm import exact_dedup, simhash_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mark string"


def prose(pick, size=80):
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(size))


def test_no_unique_text_is_lost_under_repeated_or_missing_ids(spark):
    pick = random.Random(2)
    a, b, c, d, e = (prose(pick) for _ in range(5))
    rows = [(1, a), (7, a), (7, b), (8, c), (8, c), (None, a), (None, d), (None, d), (9, None), (10, ""), (11, e), (12, e + " end")]
    documents = spark.createDataFrame([(doc, text, f"row {at}") for at, (doc, text) in enumerate(rows)], "doc_id long, text string, mark string").repartition(3)
    order = lambda found: sorted(((row.doc_id or 0, row.text or "") for row in found), key=str)
    exact = exact_dedup.without_duplicates(spark, documents)
    assert exact.columns == documents.columns
    assert order(exact.collect()) == sorted([(1, a), (7, b), (8, c), (0, d), (9, ""), (11, e), (12, e + " end")], key=str)
    near = simhash_groups.without_near_duplicates(spark, documents)
    assert near.columns == documents.columns
    assert order(near.collect()) == sorted([(1, a), (7, b), (8, c), (0, d), (9, ""), (11, e)], key=str)


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    pick = random.Random(4)
    rows, labels = [], []
    for doc in range(400):
        toxic = doc % 4 == 0
        rows.append((doc, prose(pick, pick.randint(20, 90)) + " blockhead dunce" * toxic))
        labels.append((doc, int(toxic)))
    passage = prose(pick, 40)
    clean = [(at, f"{prose(pick)} {passage} {prose(pick)}") for at in (1001, 1002)]
    rows += clean + [(1003, clean[0][1]), (1004, clean[1][1] + " x"), (1005, None), (1006, ""), (None, prose(pick)), (1007, prose(pick)), (1007, prose(pick))]
    documents = spark.createDataFrame([(doc, text, "en", "web", len(text or ""), "extra") for doc, text in rows], SCHEMA)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {row.doc_id for row in pieces}
    assert {1001, 1002, 1005, None, 1007} <= left and not {1003, 1004, 1006} & left
    assert np.mean([(doc in left) == (doc % 4 != 0) for doc in range(400)]) > 0.95
    assert len({(row.doc_id, row.doc_tokens) for row in pieces if row.doc_id == 1007}) == 2
    ends = {}
    for row in sorted(pieces, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert all(end == 1024 for at, end in ends.items() if at < max(ends))
