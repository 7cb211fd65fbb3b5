-- with: training_window, ar1_forecast
-- History plus AR(1) forecast rows with the price-shock scenario columns, no target industry.
WITH panel AS (
    SELECT industry_name, period, false AS is_forecast, CAST(NULL AS DOUBLE) AS forecast FROM training_window
    UNION ALL
    SELECT industry_name, period, true, forecast FROM ar1_forecast
)
SELECT industry_name, period, is_forecast, forecast,
       CASE WHEN is_forecast THEN forecast - 2 / 100.0 END AS scenario_low_inflation,
       CASE WHEN is_forecast THEN forecast + 2 / 100.0 END AS scenario_high_inflation,
       CASE WHEN is_forecast THEN forecast + 5 / 100.0 END AS scenario_severe_inflation,
       CASE WHEN is_forecast THEN forecast + 0.5 / 100.0 END AS scenario_mild_tariff,
       CASE WHEN is_forecast THEN forecast + 2 / 100.0 END AS scenario_severe_tariff,
       CASE WHEN is_forecast THEN forecast + 2 / 100.0 END AS scenario_sector_tariff
FROM panel
