WITH {{total_volume}},
s AS (SELECT corridor, year, volume FROM total_rows),
g AS (
    SELECT *, CASE WHEN lag(volume) OVER w <> 0 THEN (volume - lag(volume) OVER w) / lag(volume) OVER w * 100 END AS yoy_pct
    FROM s WINDOW w AS (PARTITION BY corridor ORDER BY year)
)
SELECT corridor, year, volume, yoy_pct, yoy_pct >= 0 AS rising FROM g
