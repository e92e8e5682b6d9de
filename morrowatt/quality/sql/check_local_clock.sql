-- The raw rows that state another local time than their instant's.
-- uses: stage_measurements
SELECT DISTINCT source, row_id, r.zone_id, date_heure, stated_local, true_local,
       strftime(date_heure AT TIME ZONE 'UTC', '%m %a %H') = '03 Sun 01' AND day(date_heure AT TIME ZONE 'UTC') >= 25
           AND stated_local = true_local[:11] || '02' || true_local[14:] AS is_phantom,
       ts_utc IS NOT NULL AS survives
FROM raw_measurements r
LEFT JOIN stage_measurements USING (source, row_id)
WHERE stated_local <> true_local
