-- Each served version's live and holdout error, and the rows that it served while it was not due.
-- uses: gated_runs
SELECT zone_id, model_version, count(*) AS n_rows, min(issue_date) AS first_issue_date,
       max(issue_date) AS last_issue_date, count(nullif(actual_mw, 0)) AS scored_rows,
       100 * avg(abs(forecast_mw - actual_mw) / nullif(actual_mw, 0)) AS live_mape, max(promised) AS holdout_mape,
       count(*) FILTER (due IS DISTINCT FROM model_version) AS off_version_rows
FROM (
    SELECT *,
           (SELECT arg_max(version, run_id) FROM gated_runs r
            WHERE passed AND r.zone_id = l.zone_id AND trained_at <= l.issued_at) AS due,
           (SELECT arg_max(model_mape, run_id) FROM gated_runs r
            WHERE passed AND r.zone_id = l.zone_id AND version = l.model_version) AS promised
    FROM forecast_log l
)
GROUP BY zone_id, model_version
