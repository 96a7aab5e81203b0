from signalworks.plans.lineage import table_fingerprint as source_fingerprints


def test_source_fingerprints_cover_all_tables(spark, sf001):
    rows = source_fingerprints(spark, sf001).collect()
    assert len(rows) == 12 and all(len(r["fingerprint"]) == 64 for r in rows)
