-- The flagged days of the measurements' local years and of one more year on each side.
-- uses: flagged_days, raw_measurements
SELECT *, ((epoch((day + 1)::TIMESTAMP AT TIME ZONE 'Europe/Paris')
            - epoch(day::TIMESTAMP AT TIME ZONE 'Europe/Paris')) / 3600)::INT AS day_hours
FROM flagged_days
WHERE year(day) BETWEEN (SELECT year(min(date_heure) AT TIME ZONE 'Europe/Paris') - 1 FROM raw_measurements)
                    AND (SELECT year(max(date_heure) AT TIME ZONE 'Europe/Paris') + 1 FROM raw_measurements)
