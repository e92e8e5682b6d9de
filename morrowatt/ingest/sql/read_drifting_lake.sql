-- The three measurement tables as one, with their drifting measures as doubles.
-- uses: typed_exports
SELECT 'grid_exports' AS source, row_id, zone_id, date_heure, consommation, eolien, ech_comm_allemagne_belgique,
       hydraulique_fil_eau_eclusee, eolien_offshore::DOUBLE AS eolien_offshore, stockage_batterie,
       (SELECT number FROM text_numbers WHERE text = e.destockage_batterie) AS destockage_batterie
FROM typed_exports e
UNION ALL
SELECT 'grid_realtime', row_id, zone_id, date_heure, consommation, eolien, ech_comm_allemagne_belgique,
       hydraulique_fil_eau_eclusee, eolien_offshore, stockage_batterie, NULL
FROM grid_realtime
UNION ALL
SELECT 'grid_history', row_id, zone_id, date_heure, consommation,
       (SELECT number FROM text_numbers WHERE text = h.eolien),
       (SELECT number FROM text_numbers WHERE text = h.ech_comm_allemagne_belgique), NULL, NULL, NULL, NULL
FROM grid_history h
