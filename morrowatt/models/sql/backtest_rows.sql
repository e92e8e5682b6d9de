-- The rows that the backtest forecasts, without the forecast.
-- uses: usable_rows
SELECT zone_id, hour_utc, consumption_mw AS actual_mw, lag_168h AS naive_mw, level_7d, benchmark_mw, nature_rank
FROM usable_rows
WHERE day >= DATE '2025-01-01' AND (SELECT min(day) FROM usable_rows) < DATE '2025-01-01'
