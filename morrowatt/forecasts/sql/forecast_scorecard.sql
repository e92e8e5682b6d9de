-- The three scores per zone and method.
-- uses: method_errors
SELECT zone_id, method, count(*) AS hours, 100 * avg(abs(error) / divisor) AS mape, avg(abs(error)) AS mae_mw,
       100 * avg(error / divisor) AS bias_pct
FROM method_errors
GROUP BY zone_id, method
