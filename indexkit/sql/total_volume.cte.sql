-- The all-cargo series, one row per corridor and year (latest loaded first).
total_rows AS (
    SELECT route AS corridor, year, CAST(volume_mt AS DOUBLE) AS volume, volume_mt, vessel_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY route, year ORDER BY loaded_at DESC NULLS LAST,
               volume_mt DESC NULLS LAST, vessel_count DESC NULLS LAST) AS k
        FROM shipping_stats WHERE cargo_type = 'total' AND route IS NOT NULL
    ) WHERE k = 1
)
