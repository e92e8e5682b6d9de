-- The kinds of hours in each zone's UTC months.
-- uses: build_marts
WITH dated AS (
    SELECT *, strftime(hour_utc AT TIME ZONE 'UTC', '%Y-%m') AS month FROM build_marts
), usual AS (
    SELECT zone_id, month, n_points AS usual_points
    FROM dated
    WHERE n_points > 0
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY zone_id, month ORDER BY count(*) DESC, n_points DESC) = 1
)
SELECT zone_id, month, count(*) AS hours, count(*) FILTER (n_points > 0) AS measured_hours,
       count(*) FILTER (is_interpolated) AS interpolated_hours, count(*) - count(consumption_mw) AS empty_hours,
       usual_points, count(*) FILTER (n_points > 0 AND n_points < usual_points) AS thin_hours,
       count(*) FILTER (n_points > 0 AND nature_rank = 1) AS definitive_hours,
       count(*) FILTER (n_points > 0 AND nature_rank = 2) AS consolidated_hours,
       count(*) FILTER (n_points > 0 AND nature_rank = 3) AS realtime_hours,
       count(*) - count(temperature_c) AS no_temperature_hours
FROM dated
LEFT JOIN usual USING (zone_id, month)
GROUP BY zone_id, month, usual_points
