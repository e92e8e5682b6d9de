-- What the daily run makes of each zone, without the forecast itself. It expects the tables of the merged lake.
-- uses: zone_quality_gate, check_features_complete, evaluate_forecasts, chart_cutoffs
WITH statuses AS (
    SELECT zone_id, last_measured_hour,
           CASE WHEN NOT passed THEN 'blocked' WHEN NOT is_complete THEN 'refused'
                WHEN zone_id IN (SELECT zone_id FROM forecast_log WHERE issue_date = DATE '2025-05-03') THEN 'kept'
                ELSE 'published' END AS status
    FROM zone_quality_gate
    JOIN check_features_complete USING (zone_id)
    LEFT JOIN chart_cutoffs USING (zone_id)
)
SELECT s.zone_id, status, CASE WHEN status = 'published' THEN 24 ELSE 0 END::BIGINT AS new_rows, last_measured_hour,
       CASE WHEN status IN ('kept', 'published') THEN count(day) END AS scored_days, max(day) AS last_scored_day,
       first(model_mape ORDER BY day DESC) AS last_day_mape
FROM statuses s
LEFT JOIN evaluate_forecasts e ON e.zone_id = s.zone_id AND status IN ('kept', 'published') AND day < DATE '2025-05-04'
GROUP BY s.zone_id, status, last_measured_hour
