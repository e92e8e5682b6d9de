-- The zones last measured more than 36 hours before 2025-05-03 10:00 UTC.
-- uses: hourly_grid
SELECT zone_id, max(hour_utc) AS last_measured_hour,
       (epoch(TIMESTAMP '2025-05-03 10:00:00') - epoch(last_measured_hour))::BIGINT // 3600 AS age_hours
FROM hourly_grid
WHERE consumption_mw IS NOT NULL
GROUP BY zone_id
HAVING age_hours > 36
