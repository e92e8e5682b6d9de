-- The two arrays of each location in each answer that is valid JSON; null where an array is absent or of another type.
WITH answers AS (
    SELECT DISTINCT payload_id, CASE WHEN json_valid(body) THEN body ELSE '[]' END::JSON AS doc FROM weather_payloads
), lists AS (
    SELECT payload_id, CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') ELSE [doc] END AS locations
    FROM answers
)
SELECT payload_id, request_pos,
       CASE WHEN json_type(location, '$.hourly.time') = 'ARRAY'
             AND list_has_all(['VARCHAR', 'NULL'], json_type(location, '$.hourly.time[*]'))
            THEN json_extract_string(location, '$.hourly.time[*]') END AS times,
       CASE WHEN json_type(location, '$.hourly.temperature_2m') = 'ARRAY'
             AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'],
                              json_type(location, '$.hourly.temperature_2m[*]'))
            THEN json_extract_string(location, '$.hourly.temperature_2m[*]') END AS temperatures
FROM (SELECT payload_id, unnest(locations) AS location, generate_subscripts(locations, 1) - 1 AS request_pos FROM lists)
