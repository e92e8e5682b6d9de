-- Each zone's rows and naive score in every UTC month from 2025 on that has rows before it.
-- uses: usable_rows
SELECT origin, zone_id, (SELECT count(*) FROM usable_rows WHERE day < origin) AS train_rows, hours, naive_mape
FROM (
    SELECT date_trunc('month', day)::DATE AS origin, zone_id, count(*) AS hours, avg(naive_error) AS naive_mape
    FROM usable_rows
    GROUP BY 1, 2
)
WHERE origin >= DATE '2025-01-01' AND origin > (SELECT min(day) FROM usable_rows)
