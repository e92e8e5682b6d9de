-- Each stored zone's last real-time instant and the UTC day from which it is loaded again.
SELECT zone_id, max(date_heure) AS realtime_last,
       least(max(date_heure AT TIME ZONE 'UTC') - INTERVAL 2 DAY,
             TIMESTAMP '2025-05-03 10:00:00' - INTERVAL 4 DAY)::DATE AS realtime_since
FROM grid_realtime
WHERE date_heure IS NOT NULL
GROUP BY zone_id
