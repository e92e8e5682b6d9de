-- The logged inputs of each issue against today's features.
-- uses: feature_table
SELECT l.zone_id, issue_date, count(*) AS hours, count(lag_168h) AS lag_pairs,
       avg(lag_168h - naive_mw) AS lag_shift_mw, avg(abs(lag_168h - naive_mw)) AS lag_mae_mw,
       count(f.temperature_c) AS temperature_pairs, avg(f.temperature_c - l.temperature_c) AS temperature_shift_c,
       avg(abs(f.temperature_c - l.temperature_c)) AS temperature_mae_c
FROM forecast_log l
LEFT JOIN feature_table f ON f.zone_id = l.zone_id AND f.hour_utc = l.target_hour_utc
GROUP BY 1, 2
