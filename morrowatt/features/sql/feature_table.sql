-- The target, the level and the 18 features.
-- uses: temperature_features, lag_features
SELECT a.* EXCLUDE (temperature_c), level_7d, c.* EXCLUDE (zone_id, hour_utc, local_day),
       t.* EXCLUDE (zone_id, hour_utc), l.* EXCLUDE (zone_id, hour_utc, level_7d)
FROM align_series a
JOIN calendar_features c USING (zone_id, hour_utc)
JOIN temperature_features t USING (zone_id, hour_utc)
JOIN lag_features l USING (zone_id, hour_utc)
