-- The history against the real-time values of the same instants, per zone and local month.
-- uses: raw_measurements
SELECT zone_id, strftime(date_heure AT TIME ZONE 'Europe/Paris', '%Y-%m') AS month, count(*) AS n_pairs,
       avg(revised) AS history_mw, avg(first_seen) AS realtime_mw,
       100 * (history_mw - realtime_mw) / nullif(realtime_mw, 0) AS gap_pct,
       max(abs(revised - first_seen)) AS max_abs_gap_mw
FROM (
    SELECT zone_id, date_heure, arg_max(consommation, row_id) FILTER (source = 'history') AS revised,
           arg_max(consommation, row_id) FILTER (source = 'realtime') AS first_seen
    FROM raw_measurements
    WHERE date_heure IS NOT NULL AND consommation IS NOT NULL
    GROUP BY zone_id, date_heure
)
WHERE revised IS NOT NULL AND first_seen IS NOT NULL
GROUP BY 1, 2
