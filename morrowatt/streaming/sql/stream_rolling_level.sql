-- The seven-day level of the real-time feed: each hourly value counts for the 168 hours from 48 hours later on.
WITH points AS (
    SELECT zone_id, date_heure, arg_max(consommation, row_id) AS demand
    FROM grid_realtime
    WHERE date_heure IS NOT NULL AND consommation IS NOT NULL
    GROUP BY zone_id, date_heure
), hourly AS (
    SELECT zone_id, floor(epoch(date_heure) / 3600) AS hour_number, avg(demand) AS demand FROM points GROUP BY 1, 2
)
SELECT zone_id, to_timestamp((hour_number + later) * 3600) AS hour_utc, count(*) AS n_hours, avg(demand) AS level_7d
FROM (SELECT *, unnest(range(48, 216)) AS later FROM hourly)
GROUP BY 1, 2
HAVING count(*) >= 150
