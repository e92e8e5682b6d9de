-- Every hour of each zone's range, with single missing hours of consumption and benchmark filled in.
-- uses: hourly_means
WITH axis AS (
    SELECT zone_id, to_timestamp(unnest(range(epoch(min(hour_utc))::BIGINT, epoch(max(hour_utc))::BIGINT + 1, 3600)))
               AS hour_utc
    FROM hourly_means
    GROUP BY zone_id
)
SELECT a.zone_id, a.hour_utc,
       coalesce(own.consumption_mw, (earlier.consumption_mw + later.consumption_mw) / 2) AS consumption_mw,
       coalesce(own.benchmark_mw, (earlier.benchmark_mw + later.benchmark_mw) / 2) AS benchmark_mw,
       own.* EXCLUDE (zone_id, hour_utc, consumption_mw, benchmark_mw, n_points, nature_rank),
       coalesce(own.n_points, 0) = 0 AND coalesce(earlier.n_points * later.n_points, 0) > 0 AS is_interpolated,
       coalesce(own.n_points, 0) AS n_points, own.nature_rank
FROM axis a
LEFT JOIN hourly_means own ON own.zone_id = a.zone_id AND own.hour_utc = a.hour_utc
LEFT JOIN hourly_means earlier ON earlier.zone_id = a.zone_id AND epoch(earlier.hour_utc) = epoch(a.hour_utc) - 3600
LEFT JOIN hourly_means later ON later.zone_id = a.zone_id AND epoch(later.hour_utc) = epoch(a.hour_utc) + 3600
