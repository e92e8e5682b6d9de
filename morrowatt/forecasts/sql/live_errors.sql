-- The percentage errors of the log rows of fully measured local days.
-- uses: freeze_actuals
SELECT zone_id, (target_hour_utc AT TIME ZONE 'Europe/Paris')::DATE AS day, target_hour_utc, issue_date, model_version,
       100 * abs(forecast_mw - actual_mw) / nullif(actual_mw, 0) AS model,
       100 * abs(coalesce(benchmark_published_mw, benchmark_mw) - actual_mw) / nullif(actual_mw, 0) AS benchmark,
       100 * abs(naive_mw - actual_mw) / nullif(actual_mw, 0) AS naive
FROM freeze_actuals
QUALIFY bool_and(actual_mw IS NOT NULL) OVER (PARTITION BY zone_id, day)
