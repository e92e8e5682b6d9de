-- The landed rows at or after their zone's cursor.
-- uses: typed_exports, realtime_cursors
SELECT e.*
FROM typed_exports e
LEFT JOIN realtime_cursors USING (zone_id)
WHERE date_heure IS NOT NULL AND (realtime_since IS NULL OR date_heure AT TIME ZONE 'UTC' >= realtime_since)
