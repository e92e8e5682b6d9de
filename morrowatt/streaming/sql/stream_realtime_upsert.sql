-- The newest row of each instant among the stored and the landed ones.
-- uses: typed_exports
SELECT zone_id, date_heure, row_id, fetched_at, consommation, prevision_j1, eolien, hydraulique_fil_eau_eclusee
FROM (FROM typed_exports UNION ALL BY NAME FROM grid_realtime)
WHERE date_heure IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY zone_id, date_heure
    ORDER BY fetched_at DESC NULLS LAST,
             "date" || ' ' || heure IS DISTINCT FROM strftime(date_heure AT TIME ZONE 'Europe/Paris', '%Y-%m-%d %H:%M'),
             row_id DESC
) = 1
