-- The model inputs that each zone lacks on 2025-05-04.
-- uses: feature_table
WITH wanted AS (
    SELECT zone_id, to_timestamp(epoch(TIMESTAMP '2025-05-03 22:00:00') + 3600 * unnest(range(24))) AS hour_utc
    FROM zones
), cells AS (
    SELECT zone_id, hour_utc, unnest(range(19)) AS place,
           unnest([
               'hour', 'dow', 'doy_sin', 'doy_cos', 'is_holiday', 'is_bridge', 'is_weekend_or_holiday', 'temperature_c',
               'temp_day_mean', 'temp_smooth', 'heating_degrees', 'cooling_degrees', 'lag_48h', 'lag_168h',
               'lag_48h_rel', 'lag_168h_rel', 'lag_48h_was_off', 'lag_168h_was_off', 'level_7d'
           ]) AS name,
           unnest([
               hour, dow, doy_sin, doy_cos, is_holiday, is_bridge, is_weekend_or_holiday, temperature_c,
               temp_day_mean, temp_smooth, heating_degrees, cooling_degrees, lag_48h, lag_168h,
               lag_48h_rel, lag_168h_rel, lag_48h_was_off, lag_168h_was_off, level_7d
           ]) AS value
    FROM wanted
    LEFT JOIN feature_table USING (zone_id, hour_utc)
), lacking AS (
    SELECT zone_id, string_agg(name, ',' ORDER BY place) AS names
    FROM (SELECT DISTINCT zone_id, place, name FROM cells WHERE value IS NULL)
    GROUP BY zone_id
)
SELECT zone_id, count(DISTINCT hour_utc) AS target_hours,
       count(DISTINCT hour_utc) FILTER (value IS NULL) AS incomplete_hours,
       coalesce(names, '') AS missing_columns, names IS NULL AS is_complete
FROM cells
LEFT JOIN lacking USING (zone_id)
GROUP BY zone_id, names
