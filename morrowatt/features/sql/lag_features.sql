-- The demand features and the level of every hour of every zone.
-- uses: calendar_features
SELECT zone_id, hour_utc, lag(consumption_mw, 48) OVER w AS lag_48h, lag(consumption_mw, 168) OVER w AS lag_168h,
       CASE WHEN count(consumption_mw) OVER known_week >= 150 THEN avg(consumption_mw) OVER known_week END AS level_7d,
       lag_48h / nullif(level_7d, 0) AS lag_48h_rel, lag_168h / nullif(level_7d, 0) AS lag_168h_rel,
       lag(is_weekend_or_holiday, 48) OVER w AS lag_48h_was_off,
       lag(is_weekend_or_holiday, 168) OVER w AS lag_168h_was_off
FROM align_series
JOIN calendar_features USING (zone_id, hour_utc)
WINDOW w AS (PARTITION BY zone_id ORDER BY hour_utc),
       known_week AS (PARTITION BY zone_id ORDER BY hour_utc ROWS BETWEEN 215 PRECEDING AND 48 PRECEDING)
