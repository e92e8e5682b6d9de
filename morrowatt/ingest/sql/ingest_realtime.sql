-- The merged real-time rows with their UTC month.
-- uses: merged_realtime
SELECT row_id, zone_id, strftime(date_heure AT TIME ZONE 'UTC', '%Y-%m') AS month, date_heure, heure, consommation,
       prevision_j1, eolien, hydraulique_fil_eau_eclusee, destockage_batterie
FROM merged_realtime
