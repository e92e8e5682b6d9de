-- Each method's MAPE per zone and local month.
-- uses: method_errors
SELECT zone_id, strftime(hour_utc AT TIME ZONE 'Europe/Paris', '%Y-%m') AS month,
       count(*) FILTER (method = 'model') AS hours, count(*) FILTER (method = 'benchmark') AS realtime_hours,
       100 * avg(abs(error) / divisor) FILTER (method = 'model') AS model_mape,
       100 * avg(abs(error) / divisor) FILTER (method = 'naive') AS naive_mape,
       100 * avg(abs(error) / divisor) FILTER (method = 'benchmark') AS benchmark_mape,
       CASE WHEN realtime_hours > 0 THEN 'real time' ELSE 'consolidated' END AS data_version
FROM method_errors
GROUP BY 1, 2
