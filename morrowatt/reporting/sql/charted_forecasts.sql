-- The newest forecasts from each zone's cutoff on.
-- uses: latest_forecast_per_hour, chart_cutoffs
SELECT zone_id, target_hour_utc AS hour_utc, local_label, forecast_mw, benchmark_mw
FROM latest_forecast_per_hour
JOIN chart_cutoffs USING (zone_id)
WHERE target_hour_utc >= cutoff
