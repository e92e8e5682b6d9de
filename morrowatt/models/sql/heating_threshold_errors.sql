-- The residual error of each zone's heating line at every threshold from 8 to 20 degrees.
-- uses: usable_rows
SELECT zone_id, threshold_c, count(*) AS hours,
       sqrt(var_pop(consumption_mw)
            - coalesce(pow(covar_pop(consumption_mw, heating), 2) / nullif(var_pop(heating), 0), 0)) AS rmse_mw
FROM (
    SELECT *, greatest(threshold_c - temp_smooth, 0) AS heating
    FROM (SELECT *, unnest(range(16, 41)) / 2 AS threshold_c FROM usable_rows WHERE is_weekend_or_holiday = 0)
)
GROUP BY zone_id, threshold_c
HAVING count(*) >= 168
