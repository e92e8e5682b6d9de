-- The open forecasts, scored by the earliest download that measured their hour.
-- uses: typed_exports
WITH earliest AS (
    SELECT *, to_timestamp(floor(epoch(date_heure) / 3600) * 3600) AS target_hour_utc
    FROM typed_exports
    WHERE date_heure IS NOT NULL AND consommation IS NOT NULL
    QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY zone_id, target_hour_utc)
), frozen AS (
    SELECT zone_id, target_hour_utc, fetched_at AS frozen_at, avg(demand) AS first_value
    FROM (
        SELECT zone_id, target_hour_utc, fetched_at, date_heure, arg_max(consommation, row_id) AS demand
        FROM earliest
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT zone_id, issue_date, target_hour_utc, forecast_mw, first_value AS actual_mw, frozen_at,
       100 * abs(forecast_mw - first_value) / nullif(first_value, 0) AS ape_pct
FROM forecast_log l
JOIN frozen USING (zone_id, target_hour_utc)
WHERE l.actual_mw IS NULL
