-- Each issue's hours against those of the next local day.
SELECT zone_id, issue_date, to_timestamp(day_start) AS first_hour_utc, to_timestamp(day_end - 3600) AS last_hour_utc,
       (day_end - day_start)::BIGINT // 3600 AS expected_hours, count(*) AS logged_hours,
       expected_hours - count(*) FILTER (is_expected) AS missing_hours, count(*) FILTER (NOT is_expected) AS extra_hours
FROM (
    SELECT zone_id, issue_date, epoch((issue_date + 1)::TIMESTAMP AT TIME ZONE 'Europe/Paris') AS day_start,
           epoch((issue_date + 2)::TIMESTAMP AT TIME ZONE 'Europe/Paris') AS day_end,
           epoch(target_hour_utc) >= day_start AND epoch(target_hour_utc) < day_end AS is_expected
    FROM forecast_log
)
GROUP BY zone_id, issue_date, day_start, day_end
