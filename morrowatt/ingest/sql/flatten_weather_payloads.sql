-- One row per accepted answer, city and array position with a temperature and a valid time.
-- uses: rejected_weather_payloads
SELECT payload_id, area_id, kind, fetched_at, city, pos::INT AS pos,
       try_strptime(stated, '%Y-%m-%dT%H:%M') AT TIME ZONE 'UTC' AS time_utc, reading::DOUBLE AS temperature
FROM (
    SELECT payload_id, request_pos, generate_subscripts(times, 1) - 1 AS pos,
           unnest(times) AS stated, unnest(temperatures) AS reading
    FROM payload_locations ANTI JOIN rejected_weather_payloads USING (payload_id)
)
JOIN (SELECT DISTINCT payload_id, area_id, kind, fetched_at FROM weather_payloads) USING (payload_id)
JOIN cities USING (area_id, request_pos)
WHERE reading IS NOT NULL AND strftime(try_strptime(stated, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = stated
