-- Each zone's scores against frozen and against consolidated demand.
-- uses: hourly_grid
SELECT zone_id, count(*) AS hours, 100 * avg((revised - frozen) / frozen) AS revision_pct,
       100 * avg(abs(forecast_mw - frozen) / frozen) AS model_frozen_mape,
       100 * avg(abs(forecast_mw - revised) / revised) AS model_revised_mape,
       100 * avg(abs(benchmark - frozen) / frozen) AS benchmark_frozen_mape,
       100 * avg(abs(benchmark - revised) / revised) AS benchmark_revised_mape
FROM (
    SELECT l.zone_id, forecast_mw, coalesce(benchmark_published_mw, l.benchmark_mw) AS benchmark,
           actual_mw AS frozen, consumption_mw AS revised
    FROM forecast_log l
    JOIN hourly_grid g ON g.zone_id = l.zone_id AND g.hour_utc = l.target_hour_utc
    WHERE nature_rank IN (1, 2) AND actual_mw <> 0 AND consumption_mw <> 0
)
GROUP BY zone_id
