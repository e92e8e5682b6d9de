-- The benchmark's error per zone and version of the demand.
-- uses: hourly_grid
SELECT zone_id, nature_rank, count(*) AS hours, 100 * avg(error / nullif(consumption_mw, 0)) AS bias_pct,
       100 * avg(abs(error) / nullif(consumption_mw, 0)) AS mape, avg(abs(error)) AS mae_mw
FROM (SELECT *, benchmark_mw - consumption_mw AS error FROM hourly_grid)
WHERE error IS NOT NULL AND NOT is_interpolated
GROUP BY zone_id, nature_rank
