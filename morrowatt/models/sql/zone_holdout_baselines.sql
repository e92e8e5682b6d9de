-- Each zone's rows and naive score on its own holdout.
-- uses: usable_rows
SELECT zone_id, first_day::TIMESTAMP AT TIME ZONE 'UTC' AS holdout_from,
       count(*) FILTER (day < first_day) AS train_rows, count(*) FILTER (day >= first_day) AS holdout_hours,
       avg(naive_error) FILTER (day >= first_day) AS naive_mape
FROM (SELECT *, max(day) OVER (PARTITION BY zone_id) - 56 AS first_day FROM usable_rows)
GROUP BY zone_id, first_day
