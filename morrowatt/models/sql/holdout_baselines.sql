-- Each zone's rows and naive score on the holdout that all zones share.
-- uses: usable_rows
SELECT zone_id, count(*) AS n_rows, count(*) FILTER (split = 'holdout') AS holdout_hours,
       max(max(hour_utc)) OVER () AS data_until, avg(naive_error) FILTER (split = 'holdout') AS naive_mape
FROM usable_rows
GROUP BY zone_id
