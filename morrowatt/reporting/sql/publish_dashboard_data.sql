-- A summary of each zone's dashboard document.
-- uses: recent_series, charted_forecasts, missing_issue_dates, evaluate_forecasts, trailing_scores
-- uses: registry_recent, current_model, zone_quality_gate
SELECT zone_id, strftime(c.last_measured_hour AT TIME ZONE 'Europe/Paris', '%Y-%m-%dT%H:%M') AS last_measured_hour,
       (SELECT arg_min(local_label, hour_utc) FROM recent_series s WHERE s.zone_id = c.zone_id) AS first_chart_hour,
       (SELECT count(*) FROM recent_series s WHERE s.zone_id = c.zone_id) AS chart_hours,
       (SELECT count(*) FROM charted_forecasts s WHERE s.zone_id = c.zone_id) AS forecast_hours,
       (SELECT count(*) FROM missing_issue_dates s WHERE s.zone_id = c.zone_id) AS missing_issues,
       (SELECT count(*) FROM evaluate_forecasts s WHERE s.zone_id = c.zone_id) AS scored_days,
       (SELECT count(*) FROM registry_recent s WHERE s.zone_id = c.zone_id) AS registry_entries,
       last_issue_date, month_scores.model_mape AS last_30_days_mape, version AS model_version, passed AS quality_passed
FROM chart_cutoffs c
LEFT JOIN issue_times USING (zone_id)
LEFT JOIN (FROM trailing_scores WHERE horizon = 'last_30_days') month_scores USING (zone_id)
LEFT JOIN current_model USING (zone_id)
LEFT JOIN zone_quality_gate USING (zone_id)
