-- Each data test for each charted zone. Keys and ranks cannot fail for a zone, since the queries define them.
-- uses: run_data_tests, recent_series
WITH area_failures AS (
    SELECT area_id, 'not_null' AS check_name FROM area_temperature_hourly WHERE temperature_c IS NULL
    UNION ALL SELECT series_id, 'between' FROM check_value_ranges WHERE subject = 'temperature_c'
), zone_failures AS (
    SELECT zone_id, 'temperature_c' AS subject, check_name FROM zones JOIN area_failures USING (area_id)
    UNION ALL SELECT series_id, subject, 'between' FROM check_value_ranges WHERE subject <> 'temperature_c'
    UNION ALL SELECT zone_id, 'hour_utc', 'no_gaps' FROM check_hour_gaps
    UNION ALL SELECT zone_id, 'hour_utc', 'fresh' FROM check_fresh
    UNION ALL SELECT zone_id, 'is_interpolated', 'dst_only' FROM check_interpolation_days
    UNION ALL SELECT zone_id, 'benchmark_mw', 'daily_agreement' FROM check_daily_agreement
)
SELECT zone_id, relation, subject, check_name, coalesce(own, 0) AS failures,
       CASE WHEN own IS NULL THEN 'pass' ELSE 'fail' END AS status, tests.failures AS lake_failures,
       count(*) OVER zone_tests - count(own) OVER zone_tests AS tests_passed, count(*) OVER zone_tests AS tests_total
FROM (SELECT DISTINCT zone_id FROM recent_series)
JOIN run_data_tests tests ON true
LEFT JOIN (SELECT *, count(*) AS own FROM zone_failures GROUP BY ALL) USING (zone_id, subject, check_name)
WINDOW zone_tests AS (PARTITION BY zone_id)
