-- The hours without consumption between two that have one.
-- uses: hourly_grid
SELECT zone_id, to_timestamp(unnest(range(previous + 3600, resumed, 3600))) AS missing_hour,
       to_timestamp(previous + 3600) AS gap_start, (resumed - previous) // 3600 - 1 AS gap_hours
FROM (
    SELECT zone_id, epoch(hour_utc)::BIGINT AS resumed,
           lag(resumed) OVER (PARTITION BY zone_id ORDER BY hour_utc) AS previous
    FROM hourly_grid
    WHERE consumption_mw IS NOT NULL
)
