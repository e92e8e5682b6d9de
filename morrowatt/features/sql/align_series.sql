-- Each zone's demand and temperature on one unbroken axis that covers both.
-- uses: hourly_grid, area_temperature_hourly
WITH zone_weather AS (
    SELECT zone_id, hour_utc, temperature_c
    FROM zones
    JOIN area_temperature_hourly USING (area_id)
    WHERE zone_id IN (SELECT zone_id FROM hourly_grid)
), axis AS (
    SELECT zone_id, to_timestamp(unnest(range(epoch(min(hour_utc))::BIGINT, epoch(max(hour_utc))::BIGINT + 1, 3600)))
               AS hour_utc
    FROM (SELECT zone_id, hour_utc FROM hourly_grid UNION ALL SELECT zone_id, hour_utc FROM zone_weather)
    GROUP BY zone_id
)
SELECT zone_id, hour_utc, consumption_mw, benchmark_mw, nature_rank,
       coalesce(is_interpolated, false) AS is_interpolated, temperature_c
FROM axis
LEFT JOIN hourly_grid USING (zone_id, hour_utc)
LEFT JOIN zone_weather USING (zone_id, hour_utc)
