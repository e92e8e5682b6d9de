-- Each zone's axis from its cutoff on, in whole megawatts.
-- uses: align_series, chart_cutoffs
SELECT zone_id, hour_utc, strftime(hour_utc AT TIME ZONE 'Europe/Paris', '%Y-%m-%dT%H:%M') AS local_label,
       round_even(consumption_mw, 0)::BIGINT AS consumption_mw, round_even(benchmark_mw, 0)::BIGINT AS benchmark_mw
FROM align_series
JOIN chart_cutoffs USING (zone_id)
WHERE hour_utc >= cutoff
