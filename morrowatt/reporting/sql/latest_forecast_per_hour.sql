-- The newest issue's row for each zone and target hour.
SELECT DISTINCT ON (zone_id, target_hour_utc)
       zone_id, target_hour_utc, strftime(target_hour_utc AT TIME ZONE 'Europe/Paris', '%Y-%m-%dT%H:%M') AS local_label,
       issue_date, forecast_mw, benchmark_mw, model_version
FROM forecast_log
ORDER BY zone_id, target_hour_utc, issue_date DESC
