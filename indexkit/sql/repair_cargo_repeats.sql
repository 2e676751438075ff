WITH old AS (SELECT * FROM shipping_stats UNION ALL BY NAME SELECT * FROM shipping_appends),
keys AS (
    SELECT route, count(*) AS n, count(DISTINCT volume_mt) + CAST(count(*) > count(volume_mt) AS INTEGER) AS volumes
    FROM old WHERE year IS NOT NULL AND cargo_type IS NOT NULL AND route IS NOT NULL
    GROUP BY year, cargo_type, route HAVING count(*) > 1
)
SELECT o.route, o.total_rows, coalesce(k.repeated_keys, 0) AS repeated_keys,
       CAST(coalesce(k.surplus_rows, 0) AS BIGINT) AS surplus_rows, coalesce(k.conflicting_keys, 0) AS conflicting_keys
FROM (SELECT route, count(*) AS total_rows FROM old WHERE route IS NOT NULL GROUP BY route) o
LEFT JOIN (
    SELECT route, count(*) AS repeated_keys, sum(n - 1) AS surplus_rows, count(*) FILTER (volumes > 1) AS conflicting_keys FROM keys GROUP BY route
) k ON k.route = o.route
