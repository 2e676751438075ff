SELECT year, cargo_type, route, count(*) AS rows, count(DISTINCT volume_mt) AS volumes,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM shipping_stats
WHERE year IS NOT NULL AND cargo_type IS NOT NULL AND route IS NOT NULL
GROUP BY year, cargo_type, route
HAVING count(*) > 1
