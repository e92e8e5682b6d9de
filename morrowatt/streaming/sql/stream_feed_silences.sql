-- The measured instants that are followed by over six hours without another, up to 2025-05-03 10:00 UTC.
SELECT zone_id, date_heure AS silent_from,
       lead(date_heure) OVER (PARTITION BY zone_id ORDER BY date_heure) AS resumed_at,
       (coalesce(epoch(resumed_at), epoch(TIMESTAMP '2025-05-03 10:00:00')) - epoch(date_heure)) / 3600 AS silent_hours,
       CASE WHEN silent_hours > 36 THEN 'error' ELSE 'warning' END AS severity
FROM (SELECT DISTINCT zone_id, date_heure FROM grid_realtime WHERE consommation IS NOT NULL)
WHERE date_heure AT TIME ZONE 'UTC' <= TIMESTAMP '2025-05-03 10:00:00'
QUALIFY silent_hours > 6
