-- The days without an issue inside each zone's range of issue dates.
-- uses: issue_times
SELECT zone_id, first_issue_date + unnest(range(last_issue_date - first_issue_date))::INT AS missing_date
FROM issue_times
EXCEPT
SELECT zone_id, issue_date FROM forecast_log
