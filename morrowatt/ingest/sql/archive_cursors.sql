-- Each stored area's last observation and the UTC day from which it is loaded again.
SELECT area_id, max(time_utc) AS archive_last,
       (max(time_utc AT TIME ZONE 'UTC') - INTERVAL 5 DAY)::DATE AS archive_since
FROM weather_archive
JOIN cities USING (city)
GROUP BY area_id
