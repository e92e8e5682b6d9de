-- The error of the weather forecasts per city and days of lead.
SELECT city, ((time_utc AT TIME ZONE 'UTC')::DATE - issued)::INT AS lead_days, count(*) AS n_pairs,
       avg(error) AS bias_c, avg(abs(error)) AS mae_c, sqrt(avg(error * error)) AS rmse_c
FROM (
    SELECT DISTINCT city, time_utc, issued, f.temperature - a.temperature AS error
    FROM weather_forecasts f
    JOIN weather_archive a USING (city, time_utc)
)
GROUP BY 1, 2
