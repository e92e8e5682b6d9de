-- Each area's weighted temperature from the landed answers alone.
-- uses: flatten_weather_payloads
WITH readings AS (
    SELECT DISTINCT ON (city, time_utc) city, time_utc AS hour_utc, temperature, kind
    FROM flatten_weather_payloads
    WHERE kind IN ('archive', 'forecast')
    ORDER BY city, time_utc, kind <> 'archive', fetched_at DESC, payload_id DESC, pos DESC
)
SELECT area_id, hour_utc, sum(weight * temperature) / nullif(sum(weight), 0) AS temperature_c,
       NOT bool_and(kind = 'archive') AS is_forecast
FROM (SELECT *, count(*) OVER (PARTITION BY area_id) AS area_cities FROM cities)
JOIN readings USING (city)
GROUP BY area_id, area_cities, hour_utc
HAVING count(*) = area_cities
