-- The landed downloads with their drifted columns converted back to numbers.
-- uses: text_numbers
SELECT e.* REPLACE (
    demand.number AS consommation,
    wind.number AS eolien,
    trade.number AS ech_comm_allemagne_belgique,
    river.number AS hydraulique_fil_eau_eclusee
)
FROM grid_exports e
LEFT JOIN text_numbers demand ON demand.text = e.consommation
LEFT JOIN text_numbers wind ON wind.text = e.eolien
LEFT JOIN text_numbers trade ON trade.text = e.ech_comm_allemagne_belgique
LEFT JOIN text_numbers river ON river.text = e.hydraulique_fil_eau_eclusee
