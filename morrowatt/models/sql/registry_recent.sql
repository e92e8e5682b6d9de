-- Each zone's ten latest registry entries.
-- uses: gated_runs
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY run_id DESC)::INT AS recency, version, trained_at,
       model_mape, passed, reasons
FROM gated_runs
WHERE run_id IN (SELECT max(run_id) FROM model_runs GROUP BY zone_id, version)
QUALIFY recency <= 10
