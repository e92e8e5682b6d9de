-- Each zone's holdout rows that have a day-before temperature, with its error and the naive score.
-- uses: usable_rows, temperature_as_issued
SELECT zone_id, count(*) AS hours, avg(abs(i.temperature_c - u.temperature_c)) AS temperature_mae_c,
       avg(naive_error) AS naive_mape
FROM usable_rows u
JOIN zones USING (zone_id)
JOIN temperature_as_issued i USING (area_id, hour_utc)
WHERE split = 'holdout' AND i.temperature_c IS NOT NULL
GROUP BY zone_id
