-- The values that each download loses in the four columns that arrive as text.
-- uses: text_numbers
SELECT zone_id, fetched_at, column_name, 'string' AS arrived_as, stored_as,
       count(v.text) AS n_values, count(v.text) - count(number) AS n_lost
FROM (
    SELECT zone_id, fetched_at,
           unnest(['consommation', 'eolien', 'ech_comm_allemagne_belgique', 'hydraulique_fil_eau_eclusee'])
               AS column_name,
           unnest(['double', 'bigint', 'bigint', 'double']) AS stored_as,
           unnest([consommation, eolien, ech_comm_allemagne_belgique, hydraulique_fil_eau_eclusee]) AS text
    FROM grid_exports
) v
LEFT JOIN text_numbers n ON n.text = v.text
GROUP BY ALL
