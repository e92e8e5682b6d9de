-- Each zone's range of issue dates and the time of its last issue.
SELECT zone_id, min(issue_date) AS first_issue_date, max(issue_date) AS last_issue_date,
       count(DISTINCT issue_date) AS n_issues, first(issued_at ORDER BY issue_date DESC, issued_at) AS last_issued_at,
       strftime(last_issued_at AT TIME ZONE 'Europe/Paris', '%Y-%m-%dT%H:%M') AS last_issued_local
FROM forecast_log
GROUP BY zone_id
