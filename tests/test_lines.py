"""Hand-worked and brute-force cases of reports per industry line."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelcraft.operators import forecast, hierarchy, timeline
from panelcraft.plans import jobs

LEVELS = "line_id bigint, period string, metric string, value double"


def quarters(first: int, last: int) -> list[str]:
    return [f"{q // 4}-Q{q % 4 + 1}" for q in range(first, last + 1)]


def test_history_starts_after_the_last_gap(spark):
    end = 2020 * 4 + 3  # 2020-Q4
    rows = [(1, p, m, 1.0) for p in quarters(end - 9, end) if p != "2019-Q2" for m in ("quantity_index", "price_index")]
    rows += [(1, "2021-Q1", "price_index", 1.0), (2, "2020-Q3", "price_index", 1.0), (2, "2020-Q3", "quantity_index", 1.0)]
    labor = [(1, p, 5.0, 2.0 if p > "2020-Q1" else None) for p in quarters(end - 4, end)]
    registry = spark.createDataFrame([(i, f"line {i}") for i in (1, 2, 3)], "line_id bigint, industry_name string")
    panel = spark.createDataFrame(labor, "line_id bigint, period string, employment_thousands double, avg_hourly_earnings double")
    found = timeline.common_history_start(spark.createDataFrame(rows, LEVELS), panel, registry, "2020-Q4")
    assert {tuple(r)[0]: tuple(r)[2:] for r in found.collect()} == {
        1: ("2019-Q3", "2019-Q4", "2020-Q2", "2020-Q2", 1, 0, 0),
        2: (None, None, None, None, 1, None, None),
        3: (None,) * 7,
    }


def test_wages_that_follow_prices_a_quarter_later(spark):
    prices = [0.01, 0.03, 0.02, 0.05, 0.04, 0.01]
    periods = quarters(8080, 8087)
    view = [(1, "one", p, x, 0.5) for p, x in zip(periods, prices)]
    wages = [(1, periods[i + 1], 0.1 * i, 2 * x) for i, x in enumerate(prices) if i != 2]  # one quarter is missing
    found = timeline.growth_lead_lag(
        spark.createDataFrame(view, "line_id bigint, industry_name string, period string, price_growth double, quantity_growth double"),
        spark.createDataFrame(wages, "line_id bigint, period string, employment_thousands_growth double, avg_hourly_earnings_growth double"),
        periods[0], periods[-1]).collect()
    by = {(r["pair"], r["lag"]): (r["n_quarters"], r["correlation"]) for r in found}
    assert by["price_wage", 1] == (5, pytest.approx(1.0)) and by["price_wage", 0][1] < 0.9
    assert by["quantity_employment", 1] == (5, None)  # constant output growth


@pytest.mark.parametrize("ids_per_range", [1, 7, 10_000])
def test_parents_equal_a_loop_over_the_registry(spark, ids_per_range):
    rng = random.Random(3)
    lines = [(i * rng.choice([1, 1, 3]) + 1000 * i, rng.choice([0, 4, 4, 8, 8, 12, 6])) for i in range(200)]
    expected = {}
    for i, (line, indent) in enumerate(lines):
        above = [other for other, level in lines[:i] if level < indent]
        if above:
            expected[line] = above[-1]
    registry = spark.createDataFrame(lines, "line_id bigint, indent_level int").repartition(5)
    found = hierarchy.line_parents(registry, ids_per_range * 1000)
    assert {r["line_id"]: r["parent_line_id"] for r in found.collect()} == expected


def yearly_rows(change: float = 0.0) -> list[tuple]:
    rng = np.random.default_rng(1)
    return [(line, f"line {line}", f"{2010 + i}-Q1", float(x) + (change if i >= 9 else 0.0))
            for line in (1, 2) for i, x in enumerate(rng.normal(0.02, 0.01, 12))] + [(3, "short", "2020-Q1", 0.1)]


def test_a_backtest_sees_no_later_value(spark):
    schema = "line_id bigint, industry_name string, period string, value double"
    first, other = ({(r["line_id"], r["period"]): r for r in forecast.backtest(spark.createDataFrame(yearly_rows(c), schema)).collect()}
                    for c in (0.0, 0.5))
    assert sorted(first) == [(line, f"{2010 + i}-Q1") for line in (1, 2) for i in range(6, 12)]
    for (line, period), r in first.items():
        assert r["lower"] <= r["forecast"] <= r["upper"] and r["n_train"] == int(period[:4]) - 2010
        same = all(r[c] == other[line, period][c] for c in ("forecast", "lower", "upper"))
        assert same == (period <= "2019-Q1")


def test_quarters_are_forecast_after_the_end_only(spark, monkeypatch):
    rng = np.random.default_rng(2)
    history = [(line, "name", p, float(x)) for line, last in ((1, 8091), (2, 8088)) for p, x in zip(quarters(8070, last), rng.normal(0.01, 0.01, 30))]
    history += [(3, "short", p, 0.1) for p in quarters(8087, 8091)]
    rows = spark.createDataFrame(history, "line_id bigint, industry_name string, period string, value double")
    found = [r for r in forecast.quarterly_forecast(rows, "2022-Q4", "2024-Q3").collect() if r["is_forecast"]]
    assert sorted((r["line_id"], r["period"]) for r in found) == [(line, p) for line in (1, 2) for p in quarters(8092, 8098)]
    assert all(r["lower"] <= r["forecast"] <= r["upper"] for r in found)
    assert forecast.quarterly_forecast(rows, "2022-Q4", "2022-Q4").count() == 0


def test_the_seasonal_model_is_tried_when_the_first_fails(monkeypatch):
    tried, fit = [], forecast.fit_sarima

    def failing(y, steps, order, seasonal):
        tried.append(seasonal)
        return None if seasonal[3] == 0 else fit(y, steps, order, seasonal)

    monkeypatch.setattr(forecast, "fit_sarima", failing)
    season = np.tile([0.01, 0.05, 0.02, 0.03], 6) + np.random.default_rng(3).normal(0, 1e-4, 24)
    name, mean, lower, upper = forecast.first_fit(season, 4, forecast.QUARTERLY_MODELS)
    assert tried == [(0, 0, 0, 0), (1, 0, 0, 4)] and name == "(1, 0, 0)x(1, 0, 0, 4)"
    assert np.argmax(mean) == 1 and (lower <= upper).all()


def test_series_are_fitted_side_by_side_as_if_alone(monkeypatch):
    calls, sse = [], forecast._squares
    monkeypatch.setattr(forecast, "_squares", lambda e: calls.append(1) or sse(e))
    many = np.random.default_rng(4).normal(0.02, 0.02, (300, 9))
    many[7] = np.inf
    names, *found = forecast.first_fit(many, 2, forecast.QUARTERLY_MODELS)
    assert len(calls) < 10_000 and names[7] is None and np.isnan(found[0][7]).all()
    for i in (0, 8, 299):
        name, *alone = forecast.first_fit(many[i], 2, forecast.QUARTERLY_MODELS)
        assert name == names[i] and all((a == b[i]).all() for a, b in zip(alone, found))


def test_statements_see_the_views_of_their_own_folder(spark, small, odd):
    counts = [jobs.panel_sql(spark, f, """
        SELECT count(DISTINCT g.line_id) AS n FROM v_bea_growth g
        JOIN v_crosswalk_coverage c ON c.bea_line_id = g.line_id WHERE g.period = '2020-Q1' AND c.ces_code_count >= 0""") for f in (small, odd)]
    here = [jobs.growth_view(spark, f).where("period = '2020-Q1'").select("line_id").distinct().count() for f in (small, odd)]
    assert [c.first()["n"] for c in counts] == here and here[0] != here[1]
    assert not spark.catalog.tableExists("v_bea_growth")
