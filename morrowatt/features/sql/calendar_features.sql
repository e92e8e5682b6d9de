-- The calendar features of every hour of every zone.
-- uses: align_series, flagged_days
SELECT zone_id, hour_utc, day AS local_day, hour(hour_utc AT TIME ZONE 'Europe/Paris')::INT AS hour, dow,
       sin(2 * pi() * dayofyear(day) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(day) / 365.25) AS doy_cos,
       is_holiday, is_bridge, is_weekend_or_holiday
FROM align_series
JOIN flagged_days ON day = (hour_utc AT TIME ZONE 'Europe/Paris')::DATE
