-- The lag of each zone's last measurement in its two newest months.
WITH recent AS (
    SELECT zone_id, date_heure, consommation
    FROM grid_realtime
    WHERE date_heure IS NOT NULL
    QUALIFY dense_rank() OVER (PARTITION BY zone_id ORDER BY strftime(date_heure AT TIME ZONE 'UTC', '%Y-%m') DESC) <= 2
)
SELECT zone_id, max(date_heure) FILTER (consommation IS NOT NULL) AS last_measured,
       (epoch(TIMESTAMP '2025-05-03 10:00:00') - epoch(last_measured)) / 3600 AS lag_hours,
       coalesce(lag_hours > 6, false) AS is_late
FROM zones
LEFT JOIN recent USING (zone_id)
GROUP BY zone_id
