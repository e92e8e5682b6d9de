-- The hours that each listed city lacks although its area has readings.
-- uses: stage_weather
WITH expected AS (
    SELECT city, area_id, hour_utc, temperature IS NULL AND hour_utc IS NOT NULL AS is_missing,
           count(*) FILTER (temperature IS NULL) OVER (PARTITION BY area_id, hour_utc) AS missing_cities
    FROM cities
    LEFT JOIN (SELECT DISTINCT area_id, hour_utc FROM stage_weather JOIN cities USING (city)) USING (area_id)
    LEFT JOIN stage_weather USING (city, hour_utc)
), unlisted AS (
    SELECT lower(trim(city, ' ')) AS spelling, count(*) AS readings
    FROM stage_weather ANTI JOIN cities USING (city)
    GROUP BY 1
)
SELECT city, area_id, count(hour_utc) AS area_hours, count(*) FILTER (is_missing) AS missing_hours,
       count(*) FILTER (is_missing AND missing_cities = 1) AS sole_cause_hours,
       coalesce(max(readings), 0) AS misspelled_readings
FROM expected
LEFT JOIN unlisted ON spelling = lower(trim(city, ' '))
GROUP BY city, area_id
