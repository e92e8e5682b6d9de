-- The staged points of each hour that has any, averaged.
-- uses: stage_measurements
SELECT zone_id, to_timestamp(floor(epoch(ts_utc) / 3600) * 3600) AS hour_utc,
       avg(COLUMNS('^(.*_mw|co2_g_per_kwh)$')) AS '\1',
       count(stage_measurements.consumption_mw) AS n_points, min(nature_rank) AS nature_rank
FROM stage_measurements
GROUP BY 1, 2
