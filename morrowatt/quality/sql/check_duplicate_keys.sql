-- The instants that a raw table holds more than once.
-- uses: raw_measurements
SELECT source, zone_id, date_heure, count(*) AS n_rows, count(DISTINCT row_id) AS n_versions,
       count(DISTINCT consommation) AS n_consumptions
FROM raw_measurements
WHERE date_heure IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
