-- The log with its missing actuals and published benchmarks filled in.
-- uses: hourly_grid
SELECT l.zone_id, issue_date, target_hour_utc, forecast_mw, l.benchmark_mw, naive_mw, model_version,
       coalesce(l.actual_mw, g.consumption_mw) AS actual_mw,
       coalesce(l.benchmark_published_mw, g.benchmark_mw) AS benchmark_published_mw,
       l.actual_mw IS NULL AND g.consumption_mw IS NOT NULL AS newly_frozen
FROM forecast_log l
LEFT JOIN hourly_grid g ON g.zone_id = l.zone_id AND g.hour_utc = l.target_hour_utc
