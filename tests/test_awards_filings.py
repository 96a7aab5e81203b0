import pytest

from signalworks.plans import awards as aw
from signalworks.plans import filings as fl
from tests.oracle import assert_matches

CASES = [
    (aw.award_current_version, aw.AWARD_CURRENT_VERSION_SQL),
    (aw.award_name_keys, aw.AWARD_NAME_KEYS_SQL),
    (aw.award_golden_record, aw.AWARD_GOLDEN_RECORD_SQL),
    (aw.award_agency_concentration, aw.AWARD_AGENCY_CONCENTRATION_SQL),
    (fl.filing_current_facts, fl.FILING_CURRENT_FACTS_SQL),
    (fl.filing_quarter_pivot, fl.FILING_QUARTER_PIVOT_SQL),
    (fl.filing_seasonal_change, fl.FILING_SEASONAL_CHANGE_SQL),
    (fl.filing_robust_zscore, fl.FILING_ROBUST_ZSCORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert assert_matches(job(spark, root), sql, root) > 0


def test_amendment_wins_and_counts_revisions(spark):
    from datetime import date
    rows = [
        (1, "AA", "Revenues", "USD", "CY2024Q1", "10-Q", date(2024, 5, 1), "a1", 10.0),
        (1, "AA", "Revenues", "USD", "CY2024Q1", "10-Q/A", date(2024, 6, 1), "a2", 12.0),
        (1, "AA", "SalesRevenueNet", "USD", "CY2024Q1", "10-Q", date(2024, 6, 1), "a3", 99.0),
    ]
    schema = "cik long, ticker string, concept string, unit string, frame string, form string, filed date, accession string, value double"
    df = spark.createDataFrame(rows, schema)
    import tempfile
    d = tempfile.mkdtemp(dir="/tmp")
    df.write.parquet(f"{d}/filing_facts.parquet")
    r = fl.filing_current_facts(spark, d).first()
    assert r["value"] == 12.0 and r["revision_count"] == 3 and r["accession"] == "a2"
