-- One row per submitted batch, marking the one that counts for its issue.
SELECT *, row_number() OVER (
              PARTITION BY zone_id, issue_date
              ORDER BY was_repair DESC, CASE WHEN was_repair THEN -batch_id ELSE batch_id END
          ) = 1 AS wins,
       count(*) OVER (PARTITION BY zone_id, issue_date) AS n_submissions
FROM (
    SELECT zone_id, issue_date, batch_id, coalesce(bool_or(is_repair), false) AS was_repair, count(*) AS hours,
           sum(forecast_mw) AS energy_mwh, min(issued_at) AS issued_at
    FROM (SELECT DISTINCT * FROM forecast_batches)
    GROUP BY ALL
)
