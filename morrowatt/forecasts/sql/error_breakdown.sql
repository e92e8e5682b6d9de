-- The published errors per zone, kind of day and local hour, with subtotals.
-- uses: flagged_days
SELECT zone_id, coalesce(kind, 'all') AS day_type, coalesce(clock, 'all') AS local_hour, count(*) AS hours,
       100 * avg(abs(forecast_mw - actual_mw) / actual_mw) AS model_mape,
       100 * avg(abs(naive_mw - actual_mw) / actual_mw) AS naive_mape,
       100 * avg((forecast_mw - actual_mw) / actual_mw) AS model_bias_pct,
       count(*) FILTER (abs(forecast_mw - actual_mw) < abs(naive_mw - actual_mw)) AS model_wins
FROM (
    SELECT *, strftime(target_hour_utc AT TIME ZONE 'Europe/Paris', '%H') AS clock,
           CASE WHEN is_holiday = 1 THEN 'holiday' WHEN is_bridge = 1 THEN 'bridge'
                WHEN dow >= 5 THEN 'weekend' ELSE 'workday' END AS kind
    FROM forecast_log
    JOIN flagged_days ON day = (target_hour_utc AT TIME ZONE 'Europe/Paris')::DATE
    WHERE actual_mw <> 0
)
GROUP BY zone_id, CUBE (kind, clock)
