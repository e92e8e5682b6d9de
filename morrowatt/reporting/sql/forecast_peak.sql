-- The highest hour of each zone's latest issue.
SELECT DISTINCT ON (zone_id) zone_id, issue_date, target_hour_utc AS peak_hour_utc,
       strftime(target_hour_utc AT TIME ZONE 'Europe/Paris', '%Y-%m-%dT%H:%M') AS local_label, forecast_mw AS peak_mw
FROM forecast_log
ORDER BY zone_id, issue_date DESC, forecast_mw DESC, target_hour_utc
