-- The status labels outside the known list.
-- uses: raw_measurements
SELECT source, nature, nature_rank, count(*) AS n_rows, count(DISTINCT zone_id) AS n_zones
FROM raw_measurements
WHERE nature NOT IN ('Données définitives', 'Données consolidées', 'Données temps réel')
GROUP BY ALL
