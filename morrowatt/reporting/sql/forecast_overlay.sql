-- Measured demand, forecast and benchmark in gigawatts.
-- uses: recent_series, charted_forecasts
SELECT zone_id, hour_utc, local_label, consumption_mw / 1000 AS measured_gw, forecast_mw / 1000 AS forecast_gw,
       coalesce(s.benchmark_mw, f.benchmark_mw) / 1000 AS benchmark_gw
FROM recent_series s
FULL JOIN charted_forecasts f USING (zone_id, hour_utc, local_label)
