-- How the landed downloads revise stored consumption, per zone and age in days on 2025-05-03.
-- uses: typed_exports, realtime_cursors
WITH landed AS (
    SELECT zone_id, date_heure, arg_max(consommation, (fetched_at, row_id)) AS landed_mw
    FROM typed_exports
    WHERE consommation IS NOT NULL
    GROUP BY ALL
), stored AS (
    SELECT zone_id, date_heure, arg_max(consommation, row_id) AS stored_mw
    FROM grid_realtime
    WHERE consommation IS NOT NULL
    GROUP BY ALL
)
SELECT zone_id, (DATE '2025-05-03' - (date_heure AT TIME ZONE 'UTC')::DATE)::INT AS age_days, count(*) AS n_compared,
       count(*) FILTER (landed_mw <> stored_mw) AS n_revised, max(abs(landed_mw - stored_mw)) AS max_revision_mw,
       bool_and(date_heure AT TIME ZONE 'UTC' < realtime_since) AS is_before_cursor
FROM landed
JOIN stored USING (zone_id, date_heure)
JOIN realtime_cursors USING (zone_id)
GROUP BY 1, 2
