-- The error of last week's demand as a forecast, per zone and local day.
-- uses: hourly_grid
SELECT g.zone_id, (g.hour_utc AT TIME ZONE 'Europe/Paris')::DATE AS day, count(*) AS hours,
       100 * avg(abs(naive.consumption_mw - g.consumption_mw) / nullif(g.consumption_mw, 0)) AS mape,
       avg(abs(naive.consumption_mw - g.consumption_mw)) AS mae_mw,
       100 * avg((naive.consumption_mw - g.consumption_mw) / nullif(g.consumption_mw, 0)) AS bias_pct
FROM hourly_grid g
JOIN hourly_grid naive ON naive.zone_id = g.zone_id AND epoch(naive.hour_utc) = epoch(g.hour_utc) - 168 * 3600
WHERE g.n_points > 0 AND naive.consumption_mw IS NOT NULL
GROUP BY 1, 2
