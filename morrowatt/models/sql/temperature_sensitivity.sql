-- Each zone's least-squares line of working-day demand on heating degrees.
-- uses: usable_rows
SELECT zone_id, count(*) AS hours,
       CASE WHEN count(DISTINCT heating_degrees) > 1 THEN regr_intercept(consumption_mw, heating_degrees) END
           AS base_mw,
       CASE WHEN base_mw IS NOT NULL THEN regr_slope(consumption_mw, heating_degrees) END AS mw_per_degree,
       100 * mw_per_degree / nullif(avg(consumption_mw), 0) AS pct_per_degree,
       CASE WHEN base_mw IS NOT NULL AND count(DISTINCT consumption_mw) > 1
            THEN regr_r2(consumption_mw, heating_degrees) END AS r_squared
FROM usable_rows
WHERE is_weekend_or_holiday = 0
GROUP BY zone_id
HAVING count(*) >= 168
