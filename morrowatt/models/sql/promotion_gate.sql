-- The gate result of every recorded run.
-- uses: gated_runs
SELECT run_id, zone_id, version, model_mape, naive_mape, passed, reasons FROM gated_runs
