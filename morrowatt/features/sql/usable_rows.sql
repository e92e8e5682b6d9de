-- The feature rows that a model may learn from, with their label, UTC day, split and naive percentage error.
-- uses: feature_table
SELECT *, consumption_mw / level_7d AS label, (hour_utc AT TIME ZONE 'UTC')::DATE AS day,
       CASE WHEN day < max(day) OVER () - 56 THEN 'train' ELSE 'holdout' END AS split,
       100 * abs(lag_168h - consumption_mw) / nullif(consumption_mw, 0) AS naive_error
FROM feature_table
WHERE COLUMNS(* EXCLUDE (benchmark_mw, nature_rank)) IS NOT NULL AND NOT is_interpolated
