-- Each area's weighted temperature by the newest vintages from before the hour's local day.
WITH readings AS (
    SELECT city, time_utc AS hour_utc, arg_max(temperature, issued) AS temperature, max(issued) AS issued
    FROM weather_forecasts
    WHERE issued < (time_utc AT TIME ZONE 'Europe/Paris')::DATE
    GROUP BY city, time_utc
)
SELECT area_id, hour_utc, sum(weight * temperature) / nullif(sum(weight), 0) AS temperature_c,
       min(issued) AS oldest_issued, max(issued) AS newest_issued
FROM (SELECT *, count(*) OVER (PARTITION BY area_id) AS area_cities FROM cities)
JOIN readings USING (city)
GROUP BY area_id, area_cities, hour_utc
HAVING count(*) = area_cities
