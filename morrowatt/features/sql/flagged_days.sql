-- Every day from 1970 to 2199 with its holiday flags. Easter is found by the anonymous Gregorian algorithm.
WITH easter AS (
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
           (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
           make_date(y, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS sunday
    FROM range(1969, 2201) years (y)
), holidays AS (
    SELECT unnest([
        make_date(y, 1, 1), make_date(y, 5, 1), make_date(y, 5, 8), make_date(y, 7, 14), make_date(y, 8, 15),
        make_date(y, 11, 1), make_date(y, 11, 11), make_date(y, 12, 25), sunday + 1, sunday + 39, sunday + 50
    ]) AS holiday
    FROM easter
)
SELECT day, (isodow(day) - 1)::INT AS dow, (day IN (FROM holidays))::INT AS is_holiday,
       (dow = 0 AND day + 1 IN (FROM holidays) OR dow = 4 AND day - 1 IN (FROM holidays))::INT AS is_bridge,
       (dow >= 5 OR day IN (FROM holidays))::INT AS is_weekend_or_holiday
FROM (SELECT unnest(range(TIMESTAMP '1970-01-01', TIMESTAMP '2200-01-01', INTERVAL 1 DAY))::DATE AS day)
