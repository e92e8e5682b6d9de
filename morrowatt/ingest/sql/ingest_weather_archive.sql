-- The weather archive once the landed observations are merged.
-- uses: flatten_weather_payloads, archive_cursors
WITH fresh AS (
    SELECT area_id, city, time_utc, temperature, coalesce(archive_since, DATE '2012-01-01') AS since
    FROM flatten_weather_payloads
    LEFT JOIN archive_cursors USING (area_id)
    WHERE kind = 'archive' AND (time_utc AT TIME ZONE 'UTC')::DATE BETWEEN since AND DATE '2025-05-01'
    QUALIFY row_number() OVER (PARTITION BY city, time_utc ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
), merged AS (
    SELECT city, time_utc, temperature FROM fresh
    UNION
    SELECT city, time_utc, temperature
    FROM weather_archive
    LEFT JOIN cities USING (city)
    LEFT JOIN (SELECT DISTINCT area_id, since FROM fresh) USING (area_id)
    WHERE since IS NULL OR time_utc AT TIME ZONE 'UTC' < since
)
SELECT city, time_utc, year(time_utc AT TIME ZONE 'UTC')::INT AS year, temperature FROM merged
