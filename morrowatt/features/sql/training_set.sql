-- The usable rows with their recency weights.
-- uses: usable_rows
SELECT zone_id, hour_utc, label, split,
       CASE WHEN split = 'train' THEN
           pow(0.5, floor((epoch(max(hour_utc) OVER (PARTITION BY split)) - epoch(hour_utc)) / 86400) / 730.5)
       END AS candidate_weight,
       pow(0.5, floor((epoch(max(hour_utc) OVER ()) - epoch(hour_utc)) / 86400) / 730.5) AS final_weight
FROM usable_rows
