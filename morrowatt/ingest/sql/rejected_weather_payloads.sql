-- The broken answers, each with the first reason that applies.
-- uses: payload_locations
SELECT DISTINCT payload_id, area_id, kind, fetched_at,
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'invalid_json'
            WHEN lacks_array THEN 'missing_array'
            WHEN is_uneven THEN 'unequal_arrays' END AS reason
FROM weather_payloads
LEFT JOIN (
    SELECT payload_id, bool_or(times IS NULL OR temperatures IS NULL) AS lacks_array,
           bool_or(len(times) <> len(temperatures)) AS is_uneven
    FROM payload_locations
    GROUP BY payload_id
) USING (payload_id)
WHERE reason IS NOT NULL
