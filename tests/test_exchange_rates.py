import datetime as dt

import numpy as np
import pytest

from signalworks.operators.runs import current_runs
from signalworks.plans import exchange_rates as ex
from tests.oracle import assert_matches


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_risk_matches_reference_sql(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    assert assert_matches(ex.exchange_rate_risk_summary(spark, root), ex.CURRENCY_RISK_SQL, root, digits=7) > 0


def rates_table(spark, folder, rows):
    frame = spark.createDataFrame(rows, "row_no long, market string, rate_date date, currency string, rate double")
    frame.write.parquet(f"{folder}/exchange_rates.parquet")
    return str(folder)


def test_fills_at_most_three_dates_and_takes_the_last_delivery(spark, tmp_path):
    day = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(7)]
    rows = [(i, "M", d, "AAA", 1.0 + i) for i, d in enumerate(day)]
    rows += [(10, "M", day[0], "BBB", 5.0), (11, "M", day[0], "BBB", 2.0), (12, "M", day[1], "BBB", 0.0), (13, "M", day[6], "BBB", 4.0), (14, None, day[0], "AAA", 1.0)]
    got = ex.aligned_rates(spark, rates_table(spark, tmp_path, rows)).where("currency = 'BBB'").orderBy("date_no").collect()
    assert [r["rate"] for r in got] == [2.0, 2.0, 2.0, 2.0, None, None, 4.0]
    assert [r["log_return"] for r in got] == [None, 0.0, 0.0, 0.0, None, None, None]


def test_regimes_cover_every_market_date_and_find_a_jump(spark, tmp_path):
    start = dt.date(2024, 1, 1)
    rows, level = [], {"AAA": 1.0, "BBB": 2.0}
    for i in range(150):
        for j, name in enumerate(level):
            level[name] *= 1.3 if i == 120 else 1 + 0.001 * ((i * (j + 3)) % 5 - 2)
            rows.append((len(rows), "M", start + dt.timedelta(days=i), name, level[name]))
    got = {r["rate_date"]: r for r in ex.exchange_rate_regimes(spark, rates_table(spark, tmp_path, rows)).collect()}
    assert len(got) == 150
    assert [d for d, r in got.items() if r["is_outlier"]] == [start + dt.timedelta(days=120)]
    assert got[start + dt.timedelta(days=125)]["regime"] == "stress"


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_current_regime_matches_reference_sql(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    assert_matches(ex.exchange_rate_current_regime(spark, root), ex.CURRENT_REGIME_SQL, root, digits=7)


def plain_groups(returns, groups=3):
    """Average linkage by the definition: means over all cross pairs, recomputed for every step."""
    names = sorted({name for name, _ in returns})

    def correlation(a, b):
        days = sorted({day for name, day in returns if name == a} & {day for name, day in returns if name == b})
        x, y = ([returns[name, day] for day in days] for name in (a, b))
        return float(np.corrcoef(x, y)[0, 1]) if len(days) > 1 and len(set(x)) > 1 and len(set(y)) > 1 else 0.0

    close = {(a, b): correlation(*sorted((a, b))) for a in names for b in names if a != b}
    parts = [[name] for name in names]
    while len(parts) > groups:
        mean = lambda i, j: round(sum(1 - close[a, b] for a in parts[i] for b in parts[j]) / (len(parts[i]) * len(parts[j])), 12)
        i, j = min(((i, j) for i in range(len(parts)) for j in range(i + 1, len(parts))), key=lambda pair: (mean(*pair), pair))
        parts[i] = sorted(parts[i] + parts.pop(j))
        parts.sort()
    for number, part in enumerate(parts, 1):
        for name in part:
            others = [close[name, other] for other in part if other != name]
            yield name, number, len(part), pytest.approx(np.mean(others)) if others else None


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_currency_groups_match_plain_python(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    markets, found = {}, {}
    for row in ex.aligned_rates(spark, root).where("log_return IS NOT NULL").collect():
        markets.setdefault(row.market, {})[row.currency, row.rate_date] = row.log_return
    for row in ex.exchange_rate_currency_groups(spark, root).collect():
        found.setdefault(row.market, []).append((row.currency, row.group_no, row.group_size, row.mean_correlation))
    assert found.keys() == markets.keys()
    for market, returns in markets.items():
        assert sorted(found[market]) == list(sorted(plain_groups(returns), key=lambda row: row[0]))


def test_small_markets_and_constant_rates_stay_apart(spark, tmp_path):
    day = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(9)]
    rates = {"FLAT": lambda i: 2.0, "UP": lambda i: 1.0 + i % 3, "UP2": lambda i: 2.0 + 2 * (i % 3), "ONCE": lambda i: 1.0 if i == 3 else None}
    rows = [(len(day) * k + i, market, d, name, rate(i)) for market, names in (("A", ["FLAT", "UP", "UP2", "ONCE"]), ("B", ["UP", "FLAT"]))
            for k, name in enumerate(names) for i, d in enumerate(day) for rate in [rates[name]]]
    found = {(r.market, r.currency): (r.group_no, r.group_size, r.mean_correlation) for r in ex.exchange_rate_currency_groups(spark, rates_table(spark, tmp_path, rows)).collect()}
    # The single rate is carried on for three dates, so it has returns of 0.
    assert found["A", "UP"] == found["A", "UP2"] == (3, 2, pytest.approx(1.0))
    assert (found["A", "FLAT"], found["A", "ONCE"], found["B", "FLAT"], found["B", "UP"]) == ((1, 1, None), (2, 1, None), (1, 1, None), (2, 1, None))


def test_current_runs_of_long_and_odd_series(spark):
    states = {"a": "xxyyyxzzz", "b": "x", "c": "xxxx", "d": "xyxyx", None: "xxyy"}
    rows = [(name, at, state if state != "z" else None) for name, text in states.items() for at, state in enumerate(text)]
    frame = spark.createDataFrame(rows, "name string, at int, state string").repartition(5)
    found = {row["name"]: (row.as_of, row.state, row.since, row.run_length) for row in current_runs(frame, ["name"], "at", "state").collect()}
    assert found == {"a": (8, None, 6, 3), "b": (0, "x", 0, 1), "c": (3, "x", 0, 4), "d": (4, "x", 4, 1), None: (3, "y", 2, 2)}
