-- Both cursors of each zone, and the number of its landed rows that are still to be merged.
-- uses: pending_exports, archive_cursors
SELECT zone_id, realtime_last, realtime_since,
       (SELECT count(*) FROM pending_exports p WHERE p.zone_id = z.zone_id) AS pending_rows,
       archive_last, archive_since
FROM zones z
LEFT JOIN realtime_cursors USING (zone_id)
LEFT JOIN archive_cursors USING (area_id)
