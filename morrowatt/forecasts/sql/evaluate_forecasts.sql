-- The scores of each fully measured local day.
-- uses: live_errors
SELECT zone_id, day, count(*) AS hours, avg(model) AS model_mape, avg(benchmark) AS benchmark_mape,
       avg(naive) AS naive_mape, first(model_version ORDER BY target_hour_utc, issue_date) AS model_version
FROM live_errors
GROUP BY zone_id, day
