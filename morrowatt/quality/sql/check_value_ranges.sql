-- The hourly values outside their plausible range.
-- uses: hourly_grid, area_temperature_hourly
SELECT *
FROM (
    SELECT 'consumption_mw' AS subject, zone_id AS series_id, hour_utc, consumption_mw AS value,
           min_mw AS min_value, max_mw AS max_value
    FROM hourly_grid JOIN zones USING (zone_id)
    UNION ALL
    SELECT 'benchmark_mw', zone_id, hour_utc, benchmark_mw, min_mw, max_mw FROM hourly_grid JOIN zones USING (zone_id)
    UNION ALL
    SELECT 'co2_g_per_kwh', zone_id, hour_utc, co2_g_per_kwh, 0, 200 FROM hourly_grid
    UNION ALL
    SELECT 'temperature_c', area_id, hour_utc, temperature_c, -25, 45 FROM area_temperature_hourly
)
WHERE value < min_value OR value > max_value
