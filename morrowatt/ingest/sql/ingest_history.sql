-- What a load of the history stores, per zone and UTC year.
SELECT zone_id, year(date_heure AT TIME ZONE 'UTC')::INT AS year, count(*) AS n_rows,
       count(DISTINCT date_heure) AS n_instants, count(consommation) AS n_measured,
       min(date_heure) AS first_ts, max(date_heure) AS last_ts
FROM grid_history
WHERE date_heure IS NOT NULL
GROUP BY ALL
