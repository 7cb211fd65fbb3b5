-- with: labor_monthly_rollup
-- Quarter means of the three labor levels per line and their quarter-on-quarter growth.
WITH q AS (
    SELECT line_id,
           CAST(substr(period_month, 1, 4) AS INTEGER) AS year,
           (CAST(substr(period_month, 6, 2) AS INTEGER) - 1) // 3 + 1 AS quarter,
           count(DISTINCT period_month) AS n_months,
           avg(value) FILTER (WHERE metric = 'employment_thousands') AS e,
           avg(value) FILTER (WHERE metric = 'avg_hourly_earnings') AS h,
           avg(value) FILTER (WHERE metric = 'avg_weekly_earnings') AS w
    FROM labor_monthly_rollup GROUP BY 1, 2, 3
),
filled AS (
    SELECT *, CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS period,
           row_number() OVER (PARTITION BY line_id ORDER BY year, quarter) AS rn,
           last_value(e IGNORE NULLS) OVER (PARTITION BY line_id ORDER BY year, quarter ROWS UNBOUNDED PRECEDING) AS fe,
           last_value(h IGNORE NULLS) OVER (PARTITION BY line_id ORDER BY year, quarter ROWS UNBOUNDED PRECEDING) AS fh,
           last_value(w IGNORE NULLS) OVER (PARTITION BY line_id ORDER BY year, quarter ROWS UNBOUNDED PRECEDING) AS fw
    FROM q
),
lagged AS (
    SELECT *, lag(fe) OVER o AS pe, lag(fh) OVER o AS ph, lag(fw) OVER o AS pw
    FROM filled WINDOW o AS (PARTITION BY line_id ORDER BY year, quarter)
)
SELECT line_id, CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter, period,
       CAST(n_months AS INTEGER) AS n_months,
       e AS employment_thousands, h AS avg_hourly_earnings, w AS avg_weekly_earnings,
       CASE WHEN rn = 1 OR pe IS NULL OR pe = 0 OR fe IS NULL THEN NULL ELSE fe / pe - 1 END AS employment_thousands_growth,
       CASE WHEN rn = 1 OR ph IS NULL OR ph = 0 OR fh IS NULL THEN NULL ELSE fh / ph - 1 END AS avg_hourly_earnings_growth,
       CASE WHEN rn = 1 OR pw IS NULL OR pw = 0 OR fw IS NULL THEN NULL ELSE fw / pw - 1 END AS avg_weekly_earnings_growth
FROM lagged
