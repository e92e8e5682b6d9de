-- Each zone's rows and naive score in the four weeks from 2025-04-07.
-- uses: usable_rows
SELECT date_trunc('week', day)::DATE AS origin, zone_id, count(*) AS hours, avg(naive_error) AS naive_mape
FROM usable_rows
WHERE day BETWEEN DATE '2025-04-07' AND DATE '2025-05-04'
GROUP BY 1, 2
