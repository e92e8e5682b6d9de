-- Each measured zone's last measured hour and the UTC midnight two weeks before it.
-- uses: hourly_grid
SELECT zone_id, max(hour_utc) AS last_measured_hour,
       to_timestamp((floor(epoch(last_measured_hour) / 86400) - 14) * 86400) AS cutoff
FROM hourly_grid
WHERE consumption_mw IS NOT NULL
GROUP BY zone_id
