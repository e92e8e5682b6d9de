-- The pooled scores of each zone's last 7, last 30 and all scored days.
-- uses: live_errors
SELECT zone_id, horizon, count(DISTINCT day) AS days, count(*) AS hours, avg(model) AS model_mape,
       avg(benchmark) AS benchmark_mape, avg(naive) AS naive_mape
FROM (
    SELECT *, unnest(['last_7_days', 'last_30_days', 'since_launch']) AS horizon, unnest([7, 30, recency]) AS reach
    FROM (SELECT *, dense_rank() OVER (PARTITION BY zone_id ORDER BY day DESC) AS recency FROM live_errors)
)
WHERE recency <= reach
GROUP BY zone_id, horizon
