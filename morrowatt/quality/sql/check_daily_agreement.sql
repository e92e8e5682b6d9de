-- The full UTC days on which benchmark and consumption differ by over 15 %.
-- uses: hourly_grid
SELECT zone_id, (hour_utc AT TIME ZONE 'UTC')::DATE AS day, sum(consumption_mw) AS actual_mwh,
       sum(benchmark_mw) AS benchmark_mwh, abs(benchmark_mwh - actual_mwh) / nullif(actual_mwh, 0) AS gap_ratio
FROM hourly_grid
GROUP BY 1, 2
HAVING count(consumption_mw + benchmark_mw) = 24 AND gap_ratio > 0.15
