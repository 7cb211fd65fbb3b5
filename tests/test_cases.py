"""Small hand-worked cases for the edge rules of each operator."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelcraft.operators import forecast, growth, labor, ranking, segments, store

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)


def _levels(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, period string, metric string, value double")


def test_first_quarter_growth_is_zero_and_gaps_carry_forward(spark):
    lv = _levels(spark, [
        (1, "2020-Q1", "quantity_index", 100.0), (1, "2020-Q1", "price_index", 50.0),
        (1, "2020-Q2", "quantity_index", 110.0),
        (1, "2020-Q3", "quantity_index", 121.0), (1, "2020-Q3", "price_index", 55.0),
    ])
    g = {r["period"]: r for r in growth.quarterly_growth_wide(lv).collect()}
    assert g["2020-Q1"]["quantity_growth"] == 0.0 and g["2020-Q1"]["price_growth"] == 0.0
    assert g["2020-Q1"]["quantity_price_ratio"] is None
    assert g["2020-Q2"]["price_growth"] == 0.0
    assert g["2020-Q2"]["quantity_growth"] == pytest.approx(0.1)
    assert g["2020-Q3"]["price_growth"] == pytest.approx(0.1)
    assert g["2020-Q3"]["quantity_price_ratio"] == pytest.approx(1.0)


def test_zero_previous_level_gives_null_and_one_sided_lines_get_no_growth(spark):
    lv = _levels(spark, [
        (1, "2020-Q1", "quantity_index", 0.0), (1, "2020-Q1", "price_index", 1.0),
        (1, "2020-Q2", "quantity_index", 5.0), (1, "2020-Q2", "price_index", 1.0),
        (2, "2020-Q1", "quantity_index", 1.0), (2, "2020-Q2", "quantity_index", 2.0),
    ])
    obs = growth.index_growth_observations(lv)
    rows = {(r["line_id"], r["period"], r["metric"]): r["value"] for r in obs.collect()}
    assert (1, "2020-Q2", "quantity_growth") not in rows
    assert rows[(1, "2020-Q2", "price_growth")] == 0.0
    assert not any(k[0] == 2 and k[2].endswith(("growth", "ratio")) for k in rows)
    assert rows[(2, "2020-Q2", "quantity_index")] == 2.0


def _series(spark, rows):
    return spark.createDataFrame(
        [(s, int(m[:4]), "M" + m[5:], m, v, T0) for s, m, v in rows],
        "series_id string, year int, period string, period_month string, value double, fetched_at timestamp",
    )


def _crosswalk(spark, rows):
    return spark.createDataFrame(rows, "bea_line_id bigint, ces_industry_code string")


def test_weighted_earnings_rollup(spark):
    xw = _crosswalk(spark, [(7, "00000001"), (7, "00000002"), (7, "3*")])
    pts = [("CES0000000101", "2024-01", 10.0), ("CES0000000201", "2024-01", 30.0),
           ("CES0000000103", "2024-01", 20.0), ("CES0000000203", "2024-01", 40.0)]
    r = {x["metric"]: x for x in labor.labor_monthly_rollup(_series(spark, pts), xw).collect()}
    assert r["employment_thousands"]["value"] == 40.0
    assert r["avg_hourly_earnings"]["value"] == pytest.approx(35.0)
    assert r["avg_hourly_earnings"]["n_components"] == 2
    assert "avg_weekly_earnings" not in r
    pts.append(("CES0000000301", "2024-01", 5.0))
    r = {x["metric"]: x for x in labor.labor_monthly_rollup(_series(spark, pts), xw).collect()}
    assert r["employment_thousands"]["value"] == 45.0
    assert r["avg_hourly_earnings"]["value"] == pytest.approx(30.0)


def test_labor_growth_forward_fills_missing_levels(spark):
    roll = spark.createDataFrame(
        [(1, "2024-01", "employment_thousands", 100.0, 1),
         (1, "2024-04", "avg_hourly_earnings", 9.0, 1),
         (1, "2024-07", "employment_thousands", 110.0, 1)],
        "line_id bigint, period_month string, metric string, value double, n_components int",
    )
    p = {r["period"]: r for r in labor.quarterly_labor_panel(roll).collect()}
    assert p["2024-Q1"]["employment_thousands_growth"] is None
    assert p["2024-Q2"]["employment_thousands_growth"] == 0.0
    assert p["2024-Q3"]["employment_thousands_growth"] == pytest.approx(0.1)
    assert p["2024-Q2"]["n_months"] == 1


def test_upsert_prefers_latest_then_larger_and_keeps_old_keys(spark):
    hist = spark.createDataFrame(
        [(1, "2020-Q1", "price_index", 1.0, T0), (1, "2020-Q2", "price_index", 2.0, T0)],
        "line_id bigint, period string, metric string, value double, loaded_at timestamp",
    )
    landed = spark.createDataFrame(
        [(1, "2020-Q1", "price_index", 3.0, T1), (1, "2020-Q1", "price_index", 4.0, T1)],
        "line_id bigint, period string, metric string, value double, fetched_at timestamp",
    )
    m = {r["period"]: r["value"] for r in store.merge_index_levels(hist, landed).collect()}
    assert m == {"2020-Q1": 4.0, "2020-Q2": 2.0}
    again = store.merge_index_levels(store.merge_index_levels(hist, landed), landed)
    assert {r["period"]: r["value"] for r in again.collect()} == m


def test_series_upsert_non_null_beats_null_on_a_tie(spark):
    cols = "series_id string, year int, period string, period_month string, value double, fetched_at timestamp"
    hist = spark.createDataFrame([("S", 2024, "M01", "2024-01", None, T1), ("S", 2024, "M13", "2024-13", 5.0, T1)], cols)
    landed = spark.createDataFrame([("S", 2024, "M01", "2024-01", 7.0, T1)], cols)
    rows = store.merge_series_points(hist, landed).collect()
    assert [(r["period_month"], r["value"]) for r in rows] == [("2024-01", 7.0)]


def test_iqr_fences_example(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 7.0, 100.0, None]
    view = spark.createDataFrame([(i, f"2020-Q{i % 4 + 1}{i}", v) for i, v in enumerate(vals)],
                                 "line_id bigint, period string, price_growth double")
    rows = ranking.iqr_outliers(view, "price_growth", 1.5).collect()
    assert {r["q1"] for r in rows} == {2.25} and {r["q3"] for r in rows} == {6.25}
    assert sorted(r["value"] for r in rows if r["is_outlier"]) == [100.0]


def test_zscore_constant_column_flags_nothing(spark):
    view = spark.createDataFrame([(i, "2020-Q1", 1.0) for i in range(5)],
                                 "line_id bigint, period string, price_growth double")
    assert not any(r["is_outlier"] for r in ranking.zscore_outliers(view).collect())


def test_silhouette_example(spark):
    pts = spark.createDataFrame([(1, "a", 0.0), (2, "a", 1.0), (3, "b", 4.0), (4, "b", 6.0)],
                                "line_id bigint, c string, x double")
    r = segments.silhouette(pts, "c", ["x"]).first()
    assert (r["n_points"], r["n_clusters"]) == (4, 2)
    assert r["silhouette"] == pytest.approx(0.653734, abs=1e-6)


def test_regime_bounds_are_strict(spark):
    f = spark.createDataFrame([(1, "x", 0.005, -0.01), (2, "y", 0.006, -0.01), (3, "z", 0.0, 0.006)],
                              "line_id bigint, industry_name string, avg_price_growth double, avg_quantity_growth double")
    r = {x["line_id"]: x["growth_regime"] for x in segments.growth_regime(f).collect()}
    assert r == {1: "balanced", 2: "price_led", 3: "quantity_led"}


def test_cluster_count_rule():
    assert [segments.cluster_count(n) for n in (1, 3, 4, 29, 30, 45, 60, 1000)] == [1, 3, 2, 2, 2, 3, 4, 4]


def test_ar1_example(spark):
    ys = [1, 2, 1, 2, 1, 2]
    train = spark.createDataFrame([("s", f"{2014 + i}-Q1", float(y), "2019-Q1") for i, y in enumerate(ys)],
                                  "industry_name string, period string, value double, cutoff string")
    fut = forecast.future_periods(train, "2021-Q1")
    fc = {r["step"]: r for r in forecast.ar1_forecast(train, fut).collect()}
    assert fc[1]["forecast"] == pytest.approx(1.818182, abs=1e-6)
    assert fc[1]["upper"] - fc[1]["forecast"] == pytest.approx(1.269848, abs=1e-6)
    assert fc[2]["forecast"] == pytest.approx(1.652893, abs=1e-6)
    assert fc[2]["forecast"] - fc[2]["lower"] == pytest.approx(1.716149, abs=1e-6)


def test_future_period_examples(spark):
    c = spark.createDataFrame([("a", "2026-Q1"), ("b", "2025-Q1"), ("c", "2027-Q1")],
                              "industry_name string, cutoff string")
    q = forecast.future_periods(c.where("industry_name = 'a'"), "2027-Q4", "quarterly").orderBy("step").collect()
    assert [r["period"] for r in q] == ["2026-Q2", "2026-Q3", "2026-Q4", "2027-Q1", "2027-Q2", "2027-Q3", "2027-Q4"]
    a = forecast.future_periods(c, "2027-Q1").orderBy("industry_name", "step").collect()
    assert [(r["industry_name"], r["period"]) for r in a] == [("a", "2027-Q1"), ("b", "2026-Q1"), ("b", "2027-Q1")]


def test_shock_scenarios_hit_only_the_target(spark):
    panel = spark.createDataFrame([("A", "2027-Q1", True, 0.02), ("B", "2027-Q1", True, 0.03),
                                   ("A", "2026-Q1", False, None)],
                                  "industry_name string, period string, is_forecast boolean, forecast double")
    r = {(x["industry_name"], x["period"]): x for x in forecast.shock_scenarios(panel, target="A").collect()}
    assert r[("A", "2027-Q1")]["scenario_sector_tariff"] == pytest.approx(0.04)
    assert r[("B", "2027-Q1")]["scenario_sector_tariff"] is None
    assert r[("B", "2027-Q1")]["scenario_low_inflation"] == pytest.approx(0.01)
    assert r[("A", "2026-Q1")]["scenario_high_inflation"] is None
    assert "scenario_custom" not in forecast.shock_scenarios(panel).columns
    assert "scenario_custom" in forecast.shock_scenarios(panel, custom_pp=1.0).columns


def test_sarima_ar1_order_agrees_with_closed_form():
    import numpy as np

    rng = np.random.default_rng(7)
    y = [0.5]
    for _ in range(59):
        y.append(0.6 * y[-1] + rng.normal(0, 0.1))
    y = np.array(y)
    fitted = forecast.fit_sarima(y, 3, (1, 0, 0))
    assert fitted is not None
    mean, lower, upper = fitted
    phi = float((y[1:] * y[:-1]).sum() / (y[:-1] ** 2).sum())
    assert mean[0] == pytest.approx(phi * y[-1], rel=0.05)
    assert all(lo <= m <= up for lo, m, up in zip(lower, mean, upper))
    assert all(math.isfinite(v) for v in list(mean) + list(lower) + list(upper))


def test_sign_case_zero_and_null(spark):
    from panelcraft.functions import sign_case

    df = spark.createDataFrame([(0.0, 1.0), (None, 1.0), (1.0, 1.0), (-1.0, -1.0), (-1.0, 1.0), (1.0, -1.0)],
                               "q double, p double")
    got = [r[0] for r in df.select(sign_case("q", "p")).collect()]
    assert got == ["zero_component", "zero_component", "both_positive", "both_negative",
                   "neg_num_pos_den", "pos_num_neg_den"]


def test_code_normalisation(spark):
    from panelcraft.functions import normalized_code

    df = spark.createDataFrame([(" 1234* ",), ("123456789",), ("00001234",)], "c string")
    assert [r[0] for r in df.select(normalized_code(F.col("c"))).collect()] == ["00001234", "123456789", "00001234"]


def test_exact_quantiles_with_heavy_ties(spark):
    vals = [0.0] * 400 + [float(i) for i in range(1, 301)] + [-5.0, 1000.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    import numpy as np

    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    assert ranking.exact_quantiles(df, "x", probs) == pytest.approx(list(np.quantile(vals, probs)))
    for n in (1, 2, 3, 5):
        few = df.orderBy("x").limit(n)
        assert ranking.exact_quantiles(few, "x", probs) == pytest.approx(list(np.quantile(sorted(vals)[:n], probs)))
    assert ranking.exact_quantiles(df.where("false"), "x", [0.5]) == [None]


def test_exact_quantiles_of_many_distinct_values(spark):
    df = spark.range(30_001).select((F.pmod(F.col("id") * 7919, F.lit(30_001)) / 4).alias("x"))
    assert ranking.exact_quantiles(df, "x", [0.25, 0.33335, 0.5]) == pytest.approx([1875.0, 2500.125, 3750.0])


def test_positions_match_a_full_sort_with_ties_and_groups(spark):
    import random

    from panelcraft.operators.positions import positions

    rnd = random.Random(5)
    rows = [(i, rnd.choice(["a", "b", "c"]), float(rnd.randint(0, 30))) for i in range(500)]
    df = spark.createDataFrame(rows, "line_id bigint, g string, v double").repartition(7)
    got = {r["line_id"]: r["position"] for r in positions(df, ["v", "line_id"]).collect()}
    want = {lid: i + 1 for i, (lid, _, _) in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    assert got == want
    got = {r["line_id"]: r["position"] for r in positions(df, ["v", "line_id"], groups=["g"]).collect()}
    want = {}
    for g in "abc":
        part = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        want.update({r[0]: i + 1 for i, r in enumerate(part)})
    assert got == want


def test_industry_slice_names_line_ids_and_preview(spark):
    from panelcraft.operators import filters

    view = spark.createDataFrame(
        [(1, "Mining", "2020-Q1", 0.1, 0.2, 0.5), (1, "Mining", "2020-Q2", 0.1, 0.2, 0.5),
         (2, None, "2020-Q1", 0.3, 0.1, 3.0), (3, "mining", "2020-Q1", 0.0, 0.0, None),
         (1, "Mining", "2018-Q4", 0.1, 0.2, 0.5)],
        "line_id bigint, industry_name string, period string, quantity_growth double, price_growth double, "
        "qp_ratio double",
    )
    got = filters.industry_slice(view, ["Mining"], [2], "2019-Q1", "2026-Q1")
    assert sorted((r["line_id"], r["period"]) for r in got.collect()) == [(1, "2020-Q1"), (1, "2020-Q2"), (2, "2020-Q1")]
    names = spark.createDataFrame([("Mining",), (None,)], "industry_name string")
    got = filters.industry_slice(view, names, [2], "2019-Q1", "2026-Q1", limit=2).collect()
    assert [(r["line_id"], r["period"]) for r in got] == [(1, "2020-Q1"), (1, "2020-Q2")]


def test_sampled_silhouette_is_repeatable_and_close_to_exact(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    centres = np.array([[0.0, 0.0], [3.0, 0.0], [0.0, 3.0]])
    rows = []
    for i in range(2400):
        c = i % 3
        x, y = centres[c] + rng.normal(0, 0.8, 2)
        rows.append((i, str(c), float(x), float(y)))
    pts = spark.createDataFrame(rows, "line_id bigint, c string, x double, y double")
    exact = segments.silhouette(pts, "c", ["x", "y"]).first()["silhouette"]
    a = segments.silhouette(pts, "c", ["x", "y"], sample_cap=400, seed=7).first()
    b = segments.silhouette(pts.repartition(3), "c", ["x", "y"], sample_cap=400, seed=7).first()
    assert a["n_points"] == 2400 and a["silhouette"] == pytest.approx(b["silhouette"], abs=1e-12)
    assert abs(a["silhouette"] - exact) <= 0.02
    at_cap = segments.silhouette(pts, "c", ["x", "y"], sample_cap=2400).first()["silhouette"]
    assert at_cap == pytest.approx(exact)


def test_scatter_distance(spark):
    import numpy as np

    pts = spark.createDataFrame([(i, float(i % 7), float((i * 3) % 11)) for i in range(40)],
                                "line_id bigint, x double, y double")
    direct = {r["line_id"]: r["distance"] for r in ranking.scatter_distance(pts, "x", "y").collect()}
    xs = np.array([i % 7 for i in range(40)], float)
    ys = np.array([(i * 3) % 11 for i in range(40)], float)
    want = np.sqrt(((xs - np.median(xs)) / xs.std(ddof=1)) ** 2 + ((ys - np.median(ys)) / ys.std(ddof=1)) ** 2)
    assert [direct[i] for i in range(40)] == pytest.approx(list(want))
