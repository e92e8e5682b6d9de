-- The weather features of every hour of every zone. To keep the weights finite, readings are summed in stretches of
-- 9,600; anything before the previous stretch weighs less than 2^-200.
-- uses: align_series
WITH numbered AS (
    SELECT *, count(temperature_c) OVER (PARTITION BY zone_id ORDER BY hour_utc) AS n FROM align_series
), scaled AS (
    SELECT *, n // 9600 AS stretch, pow(2, n % 9600 / 48) AS scale,
           CASE WHEN temperature_c IS NOT NULL THEN scale END AS weight
    FROM numbered
), previous AS (
    SELECT zone_id, stretch + 1 AS stretch, sum(weight * temperature_c) / pow(2, 200) AS total,
           sum(weight) / pow(2, 200) AS mass
    FROM scaled
    GROUP BY 1, 2
), smoothed AS (
    SELECT zone_id, hour_utc, temperature_c,
           avg(temperature_c) OVER (PARTITION BY zone_id, (hour_utc AT TIME ZONE 'Europe/Paris')::DATE)
               AS temp_day_mean,
           (coalesce(total, 0) + sum(weight * temperature_c) OVER w) / (coalesce(mass, 0) + sum(weight) OVER w)
               AS temp_smooth
    FROM scaled
    LEFT JOIN previous USING (zone_id, stretch)
    WINDOW w AS (PARTITION BY zone_id, stretch ORDER BY hour_utc)
)
SELECT *, CASE WHEN temp_smooth > 15 THEN 0 ELSE 15 - temp_smooth END AS heating_degrees,
       CASE WHEN temperature_c < 22 THEN 0 ELSE temperature_c - 22 END AS cooling_degrees
FROM smoothed
