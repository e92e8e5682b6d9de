-- Each city's slow average. To keep the weights finite, readings are summed in stretches of 9,600; anything before the
-- previous stretch weighs less than 2^-200.
WITH scaled AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY time_utc) AS n_readings,
           n_readings // 9600 AS stretch, pow(2, n_readings % 9600 / 48) AS weight
    FROM (SELECT DISTINCT * FROM weather_archive)
), previous AS (
    SELECT city, stretch + 1 AS stretch, sum(weight * temperature) / pow(2, 200) AS total,
           sum(weight) / pow(2, 200) AS mass
    FROM scaled
    GROUP BY 1, 2
)
SELECT city, time_utc, temperature, n_readings,
       (coalesce(total, 0) + sum(weight * temperature) OVER w) / (coalesce(mass, 0) + sum(weight) OVER w)
           AS temp_smooth,
       greatest(15 - temp_smooth, 0) AS heating_degrees
FROM scaled
LEFT JOIN previous USING (city, stretch)
WINDOW w AS (PARTITION BY city, stretch ORDER BY time_utc)
