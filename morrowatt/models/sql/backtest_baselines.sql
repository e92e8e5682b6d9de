-- The backtest's scores that do not depend on the model.
-- uses: backtest_rows
SELECT zone_id, period, count(*) AS hours, count(benchmark) AS realtime_hours,
       CASE WHEN realtime_hours > 0 THEN 'real time' ELSE 'consolidated' END AS data_version,
       100 * avg(abs(naive) / divisor) AS naive_mape, avg(abs(naive)) AS naive_mae_mw,
       100 * avg(naive / divisor) AS naive_bias_pct,
       100 * avg(abs(benchmark) / divisor) AS benchmark_mape, avg(abs(benchmark)) AS benchmark_mae_mw,
       100 * avg(benchmark / divisor) AS benchmark_bias_pct,
       100 * avg(abs(naive) / divisor) FILTER (benchmark IS NOT NULL) AS naive_realtime_mape
FROM (
    SELECT zone_id, unnest([strftime(hour_utc AT TIME ZONE 'Europe/Paris', '%Y-%m'), 'overall']) AS period,
           naive_mw - actual_mw AS naive, CASE WHEN nature_rank = 3 THEN benchmark_mw - actual_mw END AS benchmark,
           nullif(actual_mw, 0) AS divisor
    FROM backtest_rows
)
GROUP BY zone_id, period
