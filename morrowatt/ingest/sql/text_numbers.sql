-- Every text in a measure column that is a finite decimal number, with its value.
SELECT text, TRY_CAST(trim(text) AS DOUBLE) AS number
FROM (
    SELECT unnest([eolien, ech_comm_allemagne_belgique]) AS text FROM grid_history
    UNION
    SELECT unnest([consommation, eolien, ech_comm_allemagne_belgique, hydraulique_fil_eau_eclusee, destockage_batterie])
    FROM grid_exports
)
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST(trim(text) AS DOUBLE))
