-- The weather vintages once the landed forecasts are merged.
-- uses: flatten_weather_payloads
WITH fresh AS (
    SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS issued
    FROM flatten_weather_payloads
    WHERE kind = 'forecast'
    QUALIFY rank() OVER (PARTITION BY area_id, issued ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT city, issued, time_utc, arg_max(temperature, pos) AS temperature FROM fresh GROUP BY ALL
UNION
SELECT city, issued, time_utc, temperature
FROM weather_forecasts w
LEFT JOIN cities c USING (city)
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.area_id = c.area_id AND f.issued = w.issued)
