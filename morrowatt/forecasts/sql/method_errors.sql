-- Each method's error on the published hours that it is scored on, against today's demand.
-- uses: hourly_grid
SELECT zone_id, hour_utc, method, forecast - consumption_mw AS error, nullif(consumption_mw, 0) AS divisor
FROM (
    SELECT l.zone_id, hour_utc, consumption_mw, nature_rank = 3 AND g.benchmark_mw IS NOT NULL AS is_realtime,
           unnest(['model', 'naive', 'benchmark', 'model_on_realtime', 'naive_on_realtime']) AS method,
           unnest([forecast_mw, naive_mw, g.benchmark_mw, forecast_mw, naive_mw]) AS forecast
    FROM forecast_log l
    JOIN hourly_grid g ON g.zone_id = l.zone_id AND g.hour_utc = l.target_hour_utc
    WHERE consumption_mw IS NOT NULL AND NOT is_interpolated
)
WHERE is_realtime OR method IN ('model', 'naive')
