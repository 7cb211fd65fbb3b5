-- with: training_window, future_periods
-- Zero-mean first-order autoregression fitted in closed form, with an 80% band.
WITH t AS (
    SELECT industry_name, period, value,
           lag(value) OVER (PARTITION BY industry_name ORDER BY period) AS prev,
           count(*) OVER (PARTITION BY industry_name) AS n
    FROM training_window
),
fit AS (
    SELECT industry_name, sum(value * prev) / sum(prev * prev) AS phi, max(n) AS n,
           arg_max(value, period) AS y_last
    FROM t GROUP BY industry_name HAVING max(n) >= 6
),
sig AS (
    SELECT f.industry_name, f.phi, f.y_last, sum(pow(t.value - f.phi * t.prev, 2)) / (f.n - 1) AS sigma2
    FROM fit f JOIN t ON t.industry_name IS NOT DISTINCT FROM f.industry_name
    WHERE t.prev IS NOT NULL
    GROUP BY f.industry_name, f.phi, f.y_last, f.n
),
steps AS (
    SELECT s.industry_name, fp.step, fp.period, pow(s.phi, fp.step) * s.y_last AS forecast,
           s.sigma2 * (SELECT sum(pow(s.phi, 2 * j)) FROM range(0, fp.step) AS r(j)) AS variance
    FROM sig s JOIN future_periods fp ON fp.industry_name IS NOT DISTINCT FROM s.industry_name
)
SELECT industry_name, step, period, forecast,
       forecast - 1.2815515655446008 * sqrt(variance) AS lower,
       forecast + 1.2815515655446008 * sqrt(variance) AS upper
FROM steps
