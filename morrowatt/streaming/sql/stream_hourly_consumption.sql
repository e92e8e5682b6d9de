-- The hourly demand of the hours that have any staged row.
-- uses: hourly_means
SELECT zone_id, hour_utc, consumption_mw, benchmark_mw, n_points, nature_rank FROM hourly_means
