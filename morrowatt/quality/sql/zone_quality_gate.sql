-- Each zone's faults, and whether it has none.
-- uses: check_hour_gaps, check_interpolation_days, check_daily_agreement, check_value_ranges, check_fresh
SELECT *, missing_hours + stray_interpolations + disagreeing_days + range_faults + temperature_faults = 0
          AND NOT is_stale AS passed
FROM (
    SELECT zone_id,
           (SELECT count(*) FROM check_hour_gaps c WHERE c.zone_id = z.zone_id) AS missing_hours,
           (SELECT count(*) FROM check_interpolation_days c WHERE c.zone_id = z.zone_id) AS stray_interpolations,
           (SELECT count(*) FROM check_daily_agreement c WHERE c.zone_id = z.zone_id) AS disagreeing_days,
           (SELECT count(*) FROM check_value_ranges WHERE subject <> 'temperature_c' AND series_id = z.zone_id)
               AS range_faults,
           (SELECT count(*) FROM check_value_ranges WHERE subject = 'temperature_c' AND series_id = z.area_id)
               AS temperature_faults,
           zone_id IN (SELECT zone_id FROM check_fresh) AS is_stale
    FROM zones z
)
