-- The interpolated hours outside the last Sunday of October.
-- uses: hourly_grid
SELECT zone_id, hour_utc, consumption_mw
FROM (SELECT *, (hour_utc AT TIME ZONE 'UTC')::DATE AS day, make_date(year(day), 10, 31) AS month_end FROM hourly_grid)
WHERE is_interpolated AND day <> month_end - (isodow(month_end) % 7)::INT
