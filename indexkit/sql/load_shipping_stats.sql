WITH w AS (
    SELECT year, cargo_type, route, b.volume_mt, b.source
    FROM (
        SELECT year, cargo_type, route,
               arg_max({'volume_mt': CASE WHEN isnan(volume_mt) THEN NULL ELSE volume_mt END, 'source': source},
                       (reported_at, report_id)) AS b
        FROM shipping_reports GROUP BY year, cargo_type, route
    )
)
SELECT t.year, t.cargo_type,
       CASE WHEN w.year IS NOT NULL THEN CAST(CAST(w.volume_mt AS VARCHAR) AS DECIMAL(10,3)) ELSE t.volume_mt END AS volume_mt,
       t.vessel_count, t.route,
       CASE WHEN w.year IS NOT NULL THEN w.source ELSE t.source END AS source,
       t.loaded_at
FROM shipping_stats t
LEFT JOIN w ON w.year = t.year AND w.cargo_type = t.cargo_type AND w.route = t.route
UNION ALL
SELECT w.year, w.cargo_type, CAST(CAST(w.volume_mt AS VARCHAR) AS DECIMAL(10,3)), NULL, w.route, w.source, TIMESTAMP '2025-01-01 00:00:00'
FROM w
WHERE NOT EXISTS (SELECT 1 FROM shipping_stats t WHERE t.year = w.year AND t.cargo_type = w.cargo_type AND t.route = w.route)
