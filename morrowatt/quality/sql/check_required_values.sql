-- The required columns that raw rows leave null.
-- uses: raw_measurements
SELECT DISTINCT source, row_id, column_name, zone_id
FROM (
    SELECT source, row_id, zone_id, unnest(['date_heure', 'date', 'heure', 'nature']) AS column_name,
           unnest([date_heure IS NULL, "date" IS NULL, heure IS NULL, nature IS NULL]) AS is_missing
    FROM (FROM raw_measurements UNION ALL BY NAME SELECT 'exports' AS source, * FROM grid_exports)
)
WHERE is_missing
