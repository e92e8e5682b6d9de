-- The forecast and the measured peak of each issue whose target day is fully measured.
-- uses: check_issue_hours
SELECT zone_id, issue_date, max(actual_mw) AS actual_peak_mw, max(forecast_mw) AS forecast_peak_mw,
       100 * (forecast_peak_mw - actual_peak_mw) / nullif(actual_peak_mw, 0) AS peak_error_pct,
       first(target_hour_utc ORDER BY actual_mw DESC, target_hour_utc) AS actual_peak_hour,
       ((epoch(first(target_hour_utc ORDER BY forecast_mw DESC, target_hour_utc)) - epoch(actual_peak_hour))
        / 3600)::BIGINT AS hours_late
FROM forecast_log
JOIN check_issue_hours USING (zone_id, issue_date)
WHERE target_hour_utc BETWEEN first_hour_utc AND last_hour_utc
GROUP BY zone_id, issue_date, expected_hours
HAVING count(actual_mw) = expected_hours
