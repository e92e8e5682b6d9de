-- One registry entry per zone and version.
-- uses: gated_runs
WITH served AS (
    SELECT zone_id, arg_max(version, run_id) AS current_version, list_reverse_sort(list(DISTINCT version))[:3] AS newest
    FROM gated_runs
    WHERE passed
    GROUP BY zone_id
), entries AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id, version) AS n_runs
    FROM gated_runs
    QUALIFY run_id = max(run_id) OVER (PARTITION BY zone_id, version)
)
SELECT zone_id, version, row_number() OVER (PARTITION BY zone_id ORDER BY run_id) AS seq, run_id, n_runs, trained_at,
       model_mape, passed, version IS NOT DISTINCT FROM current_version AS is_current,
       is_current OR coalesce(list_contains(newest, version), false) AS file_kept
FROM entries
LEFT JOIN served USING (zone_id)
