-- The real-time table, with all its columns, once the landed downloads are merged.
-- uses: pending_exports
(SELECT * FROM grid_realtime ANTI JOIN pending_exports USING (zone_id, date_heure) WHERE date_heure IS NOT NULL)
UNION ALL BY NAME
(SELECT * FROM pending_exports QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY zone_id, date_heure))
