-- The rows of both stored measurement tables, with their source, rank and true local time.
SELECT *,
       CASE WHEN contains(lower(nature), 'définitives') THEN 1
            WHEN contains(lower(nature), 'consolidées') THEN 2
            ELSE 3 END AS nature_rank,
       "date" || ' ' || heure AS stated_local,
       strftime(date_heure AT TIME ZONE 'Europe/Paris', '%Y-%m-%d %H:%M') AS true_local
FROM (
    SELECT 'history' AS source, * REPLACE (
        CASE WHEN regexp_full_match(eolien, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(TRY_CAST(trim(eolien) AS DOUBLE))
             THEN TRY_CAST(trim(eolien) AS DOUBLE) END AS eolien
    )
    FROM grid_history
    UNION ALL BY NAME
    SELECT 'realtime' AS source, * FROM grid_realtime
)
