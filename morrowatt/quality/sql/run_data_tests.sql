-- The number of failures of each of the 19 data tests.
-- uses: check_hour_gaps, check_interpolation_days, check_daily_agreement, check_value_ranges, check_fresh
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
    SELECT 'cities' AS relation, 'city' AS subject, 'unique' AS check_name, count(*) AS failures
    FROM (SELECT 1 FROM cities GROUP BY city HAVING count(city) > 1)
    UNION ALL SELECT 'cities', 'city', 'not_null', count(*) - count(city) FROM cities
    UNION ALL SELECT 'stage_measurements', 'ts_utc', 'unique', count(*)
    FROM (SELECT 1 FROM stage_measurements GROUP BY zone_id, ts_utc HAVING count(ts_utc) > 1)
    UNION ALL SELECT 'stage_measurements', 'ts_utc', 'not_null', count(*) - count(ts_utc) FROM stage_measurements
    UNION ALL SELECT 'stage_measurements', 'nature_rank', 'accepted_values', count(DISTINCT nature_rank)
    FROM stage_measurements WHERE nature_rank NOT IN (1, 2, 3)
    UNION ALL SELECT 'stage_weather', 'hour_utc', 'unique', count(*)
    FROM (SELECT 1 FROM stage_weather GROUP BY city, hour_utc HAVING count(hour_utc) > 1)
    UNION ALL SELECT 'area_temperature_hourly', 'hour_utc', 'unique', count(*)
    FROM (SELECT 1 FROM area_temperature_hourly GROUP BY area_id, hour_utc HAVING count(hour_utc) > 1)
    UNION ALL SELECT 'area_temperature_hourly', 'hour_utc', 'not_null', count(*) - count(hour_utc)
    FROM area_temperature_hourly
    UNION ALL SELECT 'area_temperature_hourly', 'temperature_c', 'not_null', count(*) - count(temperature_c)
    FROM area_temperature_hourly
    UNION ALL SELECT 'area_temperature_hourly', 'temperature_c', 'between', count(*)
    FROM check_value_ranges WHERE subject = 'temperature_c'
    UNION ALL SELECT 'build_marts', 'hour_utc', 'unique', count(*)
    FROM (SELECT 1 FROM hourly_grid GROUP BY zone_id, hour_utc HAVING count(hour_utc) > 1)
    UNION ALL SELECT 'build_marts', 'hour_utc', 'not_null', count(*) - count(hour_utc) FROM hourly_grid
    UNION ALL SELECT 'build_marts', 'hour_utc', 'no_gaps', count(*) FROM check_hour_gaps
    UNION ALL SELECT 'build_marts', 'hour_utc', 'fresh', count(*) FROM check_fresh
    UNION ALL SELECT 'build_marts', 'is_interpolated', 'dst_only', count(*) FROM check_interpolation_days
    UNION ALL SELECT 'build_marts', 'consumption_mw', 'between', count(*)
    FROM check_value_ranges WHERE subject = 'consumption_mw'
    UNION ALL SELECT 'build_marts', 'benchmark_mw', 'between', count(*)
    FROM check_value_ranges WHERE subject = 'benchmark_mw'
    UNION ALL SELECT 'build_marts', 'benchmark_mw', 'daily_agreement', count(*) FROM check_daily_agreement
    UNION ALL SELECT 'build_marts', 'co2_g_per_kwh', 'between', count(*)
    FROM check_value_ranges WHERE subject = 'co2_g_per_kwh'
)
