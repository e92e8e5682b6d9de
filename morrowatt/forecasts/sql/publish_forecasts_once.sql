-- The log once the submitted forecasts are applied.
-- uses: submissions
WITH accepted AS (
    SELECT zone_id, issue_date, batch_id
    FROM submissions s
    WHERE wins AND (was_repair OR NOT EXISTS (
        SELECT 1 FROM forecast_log l WHERE l.zone_id = s.zone_id AND l.issue_date = s.issue_date
    ))
)
SELECT zone_id, issue_date, target_hour_utc, issued_at, forecast_mw, benchmark_mw, naive_mw, temperature_c,
       model_version, actual_mw, benchmark_published_mw, batch_id
FROM (
    SELECT * FROM forecast_log ANTI JOIN accepted USING (zone_id, issue_date)
    UNION BY NAME
    SELECT * FROM forecast_batches SEMI JOIN accepted USING (zone_id, issue_date, batch_id)
)
