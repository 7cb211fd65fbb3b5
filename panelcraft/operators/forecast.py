"""Per-series forecasts of growth: training cut, future labels, AR(1), seasonal ARIMA, shocks.

Series are industries and each is short (a handful of yearly points or a few dozen
quarters). The closed-form AR(1) is pure aggregation. The seasonal ARIMA fit is a per-series
numerical minimisation: Spark gathers each series into one row, and each Python worker fits many
short series side by side with NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions import quarter_label, quarter_ordinal, year_of

Z80 = 1.2815515655446008  # standard normal quantile for a two-sided 80% band

# Price-shock scenarios in percentage points added to forecast growth.
SCENARIOS_PP = {
    "low_inflation": -2.0,
    "high_inflation": 2.0,
    "severe_inflation": 5.0,
    "mild_tariff": 0.5,
    "severe_tariff": 2.0,
    "sector_tariff": 2.0,
}
TARGETED_SCENARIOS = {"sector_tariff"}


def training_window(history: DataFrame, value_col: str, train_end: str) -> DataFrame:
    """Cut each series at the latest Q1 period not after ``train_end``.

    ``history`` has ``industry_name`` (the series), ``period`` and the value column. The
    cut-off falls back to the series' earliest Q1 period, then to ``train_end``. Rows up to
    the cut-off with a non-NULL value are kept.
    """
    h = history.select("industry_name", "period", F.col(value_col).alias("value")).where(F.col("industry_name").isNotNull())
    # a window, not a join with the cuts: the history is derived once
    series, q1 = Window.partitionBy("industry_name"), F.col("period").endswith("-Q1")
    latest_q1 = F.max(F.when(q1 & (F.col("period") <= train_end), F.col("period"))).over(series)
    first_q1 = F.min(F.when(q1, F.col("period"))).over(series)
    return h.withColumn("cutoff", F.coalesce(latest_q1, first_q1, F.lit(train_end))).where(
        (F.col("period") <= F.col("cutoff")) & F.col("value").isNotNull()
    ).select("industry_name", "period", "value", "cutoff")


def future_periods(cutoffs: DataFrame, through: str, frequency: str = "annual") -> DataFrame:
    """Per series, the labels to forecast after its cut-off, up to ``through``, with a step number."""
    c = cutoffs.select("industry_name", "cutoff").distinct()
    if frequency == "annual":
        first, last = year_of("cutoff") + 1, F.lit(int(through[:4]))

        def label(x):
            return F.format_string("%d-Q1", x)
    elif frequency == "quarterly":
        first, last = quarter_ordinal("cutoff") + 1, quarter_ordinal(F.lit(through))
        label = quarter_label
    else:
        raise ValueError(f"unknown frequency {frequency!r}")
    seq = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    e = c.select("industry_name", F.posexplode(seq).alias("i", "x"))
    return e.select("industry_name", (F.col("i") + 1).cast("int").alias("step"), label(F.col("x")).alias("period"))


def ar1_forecast(train: DataFrame, futures: DataFrame, min_obs: int = 6) -> DataFrame:
    """Closed-form AR(1) without intercept and its 80% band, per series with ``min_obs`` values.

    phi = sum y_t y_{t-1} / sum y_{t-1}^2; sigma2 = SSE / (n - 1); the SSE expands into the
    same three sums, so the fit is one aggregate per series.
    """
    w = Window.partitionBy("industry_name").orderBy("period")
    t = train.withColumn("ylag", F.lag("value").over(w))
    pair = F.col("ylag").isNotNull()
    s = t.groupBy("industry_name").agg(
        F.count("value").alias("n"),
        F.sum(F.when(pair, F.col("value") * F.col("ylag"))).alias("sxy"),
        F.sum(F.when(pair, F.col("ylag") * F.col("ylag"))).alias("sxx"),
        F.sum(F.when(pair, F.col("value") * F.col("value"))).alias("syy"),
        F.max_by("value", "period").alias("y_last"),
    ).where((F.col("n") >= min_obs) & (F.col("sxx") > 0))
    phi = F.col("sxy") / F.col("sxx")
    s = s.withColumn("phi", phi).withColumn(
        "sigma2",
        F.greatest(F.col("syy") - 2 * F.col("phi") * F.col("sxy") + F.col("phi") ** 2 * F.col("sxx"), F.lit(0.0))
        / (F.col("n") - 1),
    )
    j = s.join(futures, "industry_name")
    h = F.col("step")
    mean = F.pow(F.col("phi"), h) * F.col("y_last")
    var = F.col("sigma2") * F.aggregate(
        F.sequence(F.lit(0), h - 1), F.lit(0.0), lambda acc, k: acc + F.pow(F.col("phi"), 2 * k)
    )
    half = F.lit(Z80) * F.sqrt(var)
    return j.select(
        "industry_name", "step", "period", mean.alias("forecast"),
        (mean - half).alias("lower"), (mean + half).alias("upper"),
    )


# ---- seasonal ARIMA by conditional sum of squares -------------------------------------


def _poly_mul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of polynomials: coefficients of B^0.. in the first axis, one series per column."""
    out = np.zeros((len(a) + len(b) - 1, a.shape[1]))
    for i, c in enumerate(a):
        out[i : i + len(b)] += c * b
    return out


def _lag_poly(coefs: np.ndarray, s: int, sign: float) -> np.ndarray:
    """1 + sign * (c1 B^s + c2 B^2s + ...) as coefficients of B^0.., one series per column."""
    p = np.zeros((len(coefs) * s + 1, coefs.shape[1]))
    p[0] = 1.0
    p[s::s] = sign * coefs
    return p


def _arma_polys(params: np.ndarray, order, seasonal) -> tuple[np.ndarray, np.ndarray]:
    """Both polynomials of each row of ``params``."""
    p, _, q = order
    sp, _, sq, s = seasonal
    ar, ma, sar, sma = np.split(params.T, np.cumsum([p, q, sp]))
    phi = _poly_mul(_lag_poly(ar, 1, -1.0), _lag_poly(sar, s, -1.0))  # 1 - phi1 B - ...
    theta = _poly_mul(_lag_poly(ma, 1, 1.0), _lag_poly(sma, s, 1.0))  # 1 + theta1 B + ...
    return phi, theta


def _residuals(w: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Conditional residuals of the ARMA recursion, one series per column of ``w``."""
    start = len(phi) - 1
    e = np.zeros_like(w)
    for t in range(start, len(w)):
        v = w[t].copy()
        for i in range(1, len(phi)):
            v += phi[i] * w[t - i]
        for j in range(1, min(len(theta), t - start + 1)):
            v -= theta[j] * e[t - j]
        e[t] = v
    return e[start:]


def _squares(e: np.ndarray) -> np.ndarray:
    rows = np.ascontiguousarray(e.T)
    return np.vecdot(rows, rows)


def _nelder_mead(f: Callable[[np.ndarray, np.ndarray], np.ndarray], m: int, k: int, iters: int = 400, tol: float = 1e-10) -> np.ndarray:
    """The least point of each of ``m`` functions of ``k`` numbers, searched side by side from 0.

    ``f(points, which)`` gives the value of function ``which[i]`` at ``points[i]``. A search takes the
    same steps whatever the others do, and leaves when its simplex is flat.
    """
    live = np.arange(m)
    pts = np.zeros((m, k + 1, k))
    pts[:, 1:] += np.eye(k) * 0.1
    vals = np.stack([f(pts[:, i], live) for i in range(k + 1)], axis=1)
    for _ in range(iters):
        order = np.argsort(vals[live], axis=1)
        p, v = np.take_along_axis(pts[live], order[..., None], 1), np.take_along_axis(vals[live], order, 1)
        pts[live], vals[live] = p, v
        going = np.abs(v[:, -1] - v[:, 0]) > tol * (1 + np.abs(v[:, 0]))
        live, p, v = live[going], p[going], v[going]
        if not len(live):
            break
        cen, worst = p[:, :-1].mean(axis=1), p[:, -1].copy()
        x = cen + (cen - worst)
        fx = f(x, live)
        far, near = np.flatnonzero(fx < v[:, 0]), np.flatnonzero(~(fx < v[:, 0]) & ~(fx < v[:, -2]))
        if len(far):
            xe = cen[far] + 2 * (cen[far] - worst[far])
            fe = f(xe, live[far])
            better = fe < fx[far]
            x[far[better]], fx[far[better]] = xe[better], fe[better]
        if len(near):
            xc = cen[near] + 0.5 * (worst[near] - cen[near])
            fc = f(xc, live[near])
            better = fc < v[near, -1]
            x[near[better]], fx[near[better]] = xc[better], fc[better]
            rest = near[~better]
            if len(rest):
                for i in range(1, k + 1):
                    p[rest, i] = p[rest, 0] + 0.5 * (p[rest, i] - p[rest, 0])
                    v[rest, i] = f(p[rest, i], live[rest])
                x[rest], fx[rest] = p[rest, -1], v[rest, -1]
        p[:, -1], v[:, -1] = x, fx
        pts[live], vals[live] = p, v
    return pts[np.arange(m), np.argmin(vals, axis=1)]


@np.errstate(all="ignore")
def fit_sarima(y: np.ndarray, steps: int, order, seasonal=(0, 0, 0, 0), level_z: float = Z80):
    """Mean, lower and upper per step of a seasonal ARIMA without trend, or None if it fails.

    ``y`` is one series or, as rows, several of one length, which are fitted side by side, each by
    itself. Of several, those that fail have NaN.
    """
    p, d, q = order
    sp, sd, sq, s = seasonal
    s = s or 1
    y = np.asarray(y, dtype=float)
    rows = np.atleast_2d(y).T
    n, m = rows.shape
    diff = np.array([1.0])
    for _ in range(d):
        diff = np.convolve(diff, [1.0, -1.0])
    for _ in range(sd):
        seas = np.zeros(s + 1)
        seas[0], seas[s] = 1.0, -1.0
        diff = np.convolve(diff, seas)
    nd, k = len(diff) - 1, p + q + sp + sq
    if n - nd < max(2, k + 1) or n - nd <= p + sp * s:
        return None
    w = sum(c * rows[nd - i : n - i] for i, c in enumerate(diff))

    def sse(params, which):
        v = _squares(_residuals(w[:, which], *_arma_polys(params, order, (sp, sd, sq, s))))
        return np.where(np.isfinite(v), v, 1e300)

    phi, theta = _arma_polys(_nelder_mead(sse, m, k) if k else np.zeros((m, 0)), order, (sp, sd, sq, s))
    e = _residuals(w, phi, theta)
    sigma2 = _squares(e) / len(e)
    # Forecast the differenced series, then undo the differencing.
    wf, ef, yf = list(w), [*np.zeros((len(w) - len(e), m)), *e], list(rows)
    for _ in range(steps):
        v = np.zeros(m)
        for i in range(1, len(phi)):
            v -= phi[i] * wf[-i]
        for j in range(1, min(len(theta), len(ef) + 1)):
            v += theta[j] * ef[-j]
        wf.append(v)
        ef.append(np.zeros(m))
        yf.append(v - sum(diff[i] * yf[-i] for i in range(1, nd + 1)))
    mean = np.array(yf[n:])
    # psi weights of the full model (differencing folded into the AR side).
    full_ar = _poly_mul(phi, np.repeat(diff[:, None], m, axis=1))
    psi = np.zeros((steps, m))
    psi[0] = 1.0
    for j in range(1, steps):
        v = theta[j].copy() if j < len(theta) else np.zeros(m)
        for i in range(1, min(j, len(full_ar) - 1) + 1):
            v -= full_ar[i] * psi[j - i]
        psi[j] = v
    half = level_z * np.sqrt(sigma2 * np.cumsum(psi ** 2, axis=0))
    out = np.stack([mean, mean - half, mean + half]).transpose(0, 2, 1)
    good = np.isfinite(out).all(axis=(0, 2))
    if y.ndim == 1:
        return tuple(out[:, 0]) if good[0] else None
    return tuple(np.where(good[:, None], out, np.nan))


def _model_chain(order, seasonal, frequency):
    chain = [(tuple(order), tuple(seasonal))]
    if frequency == "quarterly":
        chain += [((1, 0, 0), (1, 0, 0, 4)), ((1, 0, 1), (0, 0, 0, 0))]
    else:
        chain += [((1, 0, 0), (0, 0, 0, 0)), ((0, 0, 1), (0, 0, 0, 0))]
    return chain


def first_fit(y: np.ndarray, steps: int, chain):
    """Name, mean and band of the first model of ``chain`` that can be fitted, or None.

    For several series, the rows of ``y``, each has its own first model; those without one have the
    name None.
    """
    rows = np.atleast_2d(y)
    names, found = np.full(len(rows), None, object), np.full((3, len(rows), steps), np.nan)
    for order, seasonal in chain:
        left = np.flatnonzero(np.equal(names, None))
        fitted = fit_sarima(rows[left], steps, order, seasonal) if len(left) else None
        if fitted is not None:
            good = ~np.isnan(fitted[0]).any(axis=1)
            names[left[good]] = f"{order}x{seasonal}"
            found[:, left[good]] = np.stack(fitted)[:, good]
    if np.ndim(y) == 2:
        return names, *found
    return None if names[0] is None else (names[0], *found[:, 0])


def gathered(history: DataFrame, key: str, series_per_task: int, *more: Column) -> DataFrame:
    """One row per series: ``key``, its ``values`` in the order of their periods, and ``more`` aggregates.

    A fit costs far more than moving its few rows, so series are spread over a fixed number of tasks
    that the adaptive planner does not join.
    """
    tasks = max(1, math.ceil(history.select(key).distinct().count() / series_per_task))
    points = F.array_sort(F.collect_list(F.struct("period", "value")))
    return history.repartition(tasks, key).groupBy(key).agg(points.getField("value").alias("values"), *more)


def fit_series(series: DataFrame, chain) -> DataFrame:
    """Forecasts of each row's ``values`` for ``steps`` steps by the first model of ``chain`` that fits.

    Returns the other columns with step, forecast, lower, upper and model; rows that no model fits
    give none. Series of one length are fitted side by side.
    """
    series = series.where("steps > 0")
    keys = [f for f in series.schema.fields if f.name not in ("values", "steps")]
    names = [*(f.name for f in keys), "step", "forecast", "lower", "upper", "model"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in keys),
                        "step int, forecast double, lower double, upper double, model string"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, steps = batch.column("values"), batch.column("steps").to_numpy()
            ends, flat = values.offsets.to_numpy(), values.values.to_numpy(zero_copy_only=False)
            sizes = np.diff(ends)
            for n, h in sorted(set(zip(sizes.tolist(), steps.tolist()))):
                rows = np.flatnonzero((sizes == n) & (steps == h))
                model, *found = first_fit(flat[ends[rows][:, None] + np.arange(n)], h, chain)
                good = np.flatnonzero(np.not_equal(model, None))
                at = pa.array(np.repeat(rows[good], h))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name).take(at) for f in keys), pa.array(np.tile(np.arange(1, h + 1, dtype=np.int32), len(good))),
                     *(pa.array(x[good].ravel()) for x in found), pa.array(np.repeat(model[good], h), pa.string())], names)

    return series.mapInArrow(fit, schema)


def sarima_forecast(train: DataFrame, futures: DataFrame, order=(1, 0, 1), seasonal=(0, 0, 0, 0),
                    frequency: str = "annual", min_obs: int = 6, series_per_task: int = 2048) -> DataFrame:
    """Seasonal ARIMA mean and 80% band per series and step, trying fallbacks in turn.

    Series shorter than ``min_obs``, with no future step, or where every model fails give no
    rows. ``model`` names the order that was used.
    """
    steps = futures.groupBy("industry_name").agg(F.max("step").alias("n_steps"))
    rows = train.join(steps, "industry_name").select("industry_name", "period", "value", "n_steps")
    series = gathered(rows, "industry_name", series_per_task, F.max("n_steps").alias("steps")).where(F.size("values") >= min_obs)
    return fit_series(series, _model_chain(order, seasonal, frequency)).join(futures, ["industry_name", "step"]).select(
        "industry_name", "step", "period", "forecast", "lower", "upper", "model"
    )


def forecast_panel(train: DataFrame, forecasts: DataFrame, futures: DataFrame) -> DataFrame:
    """History rows (actual) plus forecast rows; series with no future period give no rows."""
    has_future = futures.select("industry_name").distinct()
    hist = train.join(has_future, "industry_name", "left_semi").select(
        "industry_name", "period", F.col("value").alias("actual"),
        F.lit(None).cast("double").alias("forecast"), F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"), F.lit(False).alias("is_forecast"),
    )
    fut = forecasts.select(
        "industry_name", "period", F.lit(None).cast("double").alias("actual"),
        "forecast", "lower", "upper", F.lit(True).alias("is_forecast"),
    )
    return hist.unionByName(fut)


def shock_scenarios(panel: DataFrame, target: str | None = None, custom_pp: float = 0.0,
                    scenarios: dict[str, float] | None = None) -> DataFrame:
    """Adds ``scenario_<name>`` = forecast + pp / 100 on forecast rows (no refit, no compounding).

    The targeted scenario hits only the target industry (every industry when none is given).
    A custom scenario is added only for a non-zero ``custom_pp``.
    """
    scenarios = dict(SCENARIOS_PP if scenarios is None else scenarios)
    if custom_pp:
        scenarios["custom"] = float(custom_pp)
    on = F.col("is_forecast") & F.col("forecast").isNotNull()
    cols = {}
    for name, pp in scenarios.items():
        cond = on
        if name in TARGETED_SCENARIOS and target is not None:
            cond = cond & (F.col("industry_name") == F.lit(target))
        cols["scenario_" + name] = F.when(cond, F.col("forecast") + F.lit(pp / 100.0))
    return panel.withColumns(cols)


# ---- forecasts per registry line ---------------------------------------------------------

#: Order and seasonal order of the quarterly models, in the order they are tried.
QUARTERLY_MODELS = [((1, 0, 1), (0, 0, 0, 0)), ((1, 0, 0), (1, 0, 0, 4))]


def backtest(history: DataFrame, order=(1, 0, 1), min_obs: int = 6) -> DataFrame:
    """What the yearly model would have said before each known value of a line.

    ``history`` has line_id, industry_name, period and a non-NULL value. Every value with at least
    ``min_obs`` earlier ones is forecast from those alone: the training window grows by one value
    and the model is fitted again. ``naive`` repeats the value just before. Where no model can be
    fitted the forecast and its band are NULL.
    """
    line = Window.partitionBy("line_id").orderBy("period")
    placed = history.withColumn("place", F.row_number().over(line) - 1).withColumn("naive", F.lag("value").over(line))
    lines = gathered(history, "line_id", 1024).where(F.size("values") > min_obs)
    tests = lines.select("line_id", "values", F.explode(F.sequence(F.lit(min_obs), F.size("values") - 1)).alias("place")).select(
        "line_id", "place", F.slice("values", F.lit(1), F.col("place")).alias("values"), F.lit(1).alias("steps"))
    fitted = fit_series(tests, _model_chain(order, (0, 0, 0, 0), "annual"))
    return placed.where(F.col("place") >= min_obs).join(fitted, ["line_id", "place"], "left").select(
        "line_id", "industry_name", "period", F.col("place").cast("int").alias("n_train"), F.col("value").alias("actual"), "naive",
        "forecast", "lower", "upper")


def quarterly_forecast(history: DataFrame, end: str, through: str, min_obs: int = 6) -> DataFrame:
    """History and forecast rows of each line for the quarters after ``end`` up to ``through``.

    ``history`` has line_id, industry_name, period and a non-NULL value, up to ``end``. A line whose
    history stops earlier is forecast from there on. Lines with fewer than ``min_obs`` values, or
    that no model fits, keep their history only; without a quarter to forecast there are no rows.
    """
    ordinal = lambda period: int(period[:4]) * 4 + int(period[6]) - 1
    first, last = ordinal(end) + 1, ordinal(through)
    none = F.lit(None).cast("double")
    past = history.select("line_id", "industry_name", "period", F.col("value").alias("actual"), none.alias("forecast"), none.alias("lower"),
                          none.alias("upper"), F.lit(False).alias("is_forecast"))
    if last < first:
        return past.limit(0)
    lines = gathered(history, "line_id", 1024, F.max("industry_name").alias("industry_name"),
                     (F.lit(last) - quarter_ordinal(F.max("period"))).cast("int").alias("steps")).where(F.size("values") >= min_obs)
    found = fit_series(lines.withColumn("n_steps", F.col("steps")), QUARTERLY_MODELS)
    future = found.withColumn("place", F.lit(last) - F.col("n_steps") + F.col("step")).where(F.col("place") >= first).select(
        "line_id", "industry_name", quarter_label("place").alias("period"), none.alias("actual"), "forecast", "lower", "upper",
        F.lit(True).alias("is_forecast"))
    return past.unionByName(future)
