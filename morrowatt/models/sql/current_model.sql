-- Each zone's last passing run, and whether signature c93b5e under library 2.4.1 can serve it.
-- uses: gated_runs
SELECT zone_id, run_id, version, trained_at, data_until, train_rows, model_mape,
       CASE WHEN run_id IS NULL THEN 'missing' WHEN NOT suffix(version, 'c93b5e') THEN 'other_code'
            WHEN library_version <> '2.4.1' THEN 'other_library' ELSE 'ready' END AS status,
       status IN ('missing', 'other_code') AS is_stale
FROM zones
LEFT JOIN (SELECT DISTINCT ON (zone_id) * FROM gated_runs WHERE passed ORDER BY zone_id, run_id DESC) USING (zone_id)
