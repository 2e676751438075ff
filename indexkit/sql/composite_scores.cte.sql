-- Composite scores per corridor and window year (2014..2024), unrounded.
{{total_volume}},
ents AS (
    SELECT DISTINCT corridor FROM (
        SELECT region AS corridor FROM ice_extent
        UNION ALL SELECT route FROM shipping_stats
        UNION ALL SELECT corridor FROM route_economics
    ) WHERE corridor IS NOT NULL
),
years AS (SELECT CAST(range AS INT) AS year FROM range(2014, 2025)),
ice_y AS (
    SELECT region AS corridor, year, avg(extent_mkm2) AS x
    FROM ice_extent WHERE year BETWEEN 2014 AND 2024 AND region IS NOT NULL
    GROUP BY region, year
),
ice_s AS (
    SELECT corridor, year, x, min(x) OVER (PARTITION BY corridor) AS lo, max(x) OVER (PARTITION BY corridor) AS hi
    FROM ice_y
),
ice_i AS (
    SELECT corridor, year, CASE WHEN hi = lo THEN 0.5 ELSE 1.0 - (x - lo) / (hi - lo) END AS ice_index FROM ice_s
    UNION ALL
    SELECT e.corridor, y.year, 0.5 FROM ents e CROSS JOIN years y
    WHERE NOT EXISTS (SELECT 1 FROM ice_y i WHERE i.corridor = e.corridor)
),
tr AS (
    SELECT corridor, year, volume AS v FROM total_rows WHERE year BETWEEN 2014 AND 2024
),
tr_s AS (
    SELECT *, avg(v) OVER (PARTITION BY corridor) AS m, stddev_pop(v) OVER (PARTITION BY corridor) AS sd FROM tr
),
trade_i AS (
    SELECT corridor, year, CASE WHEN sd > 0 THEN 1.0 / (1.0 + exp(-((v - m) / sd))) END AS trade_index FROM tr_s
    UNION ALL
    SELECT e.corridor, y.year, 0.5 FROM ents e CROSS JOIN years y
    WHERE NOT EXISTS (SELECT 1 FROM tr t WHERE t.corridor = e.corridor)
),
route_pairs AS (
    SELECT c.corridor, c.distance_nm AS cand_nm, a.distance_nm AS alt_nm
    FROM route_economics c JOIN route_economics a
      ON c.corridor IS NOT DISTINCT FROM a.corridor
     AND c.origin_port IS NOT DISTINCT FROM a.origin_port
     AND c.dest_port IS NOT DISTINCT FROM a.dest_port
    WHERE c.route = 'NSR' AND a.route <> 'NSR'
),
route_m AS (
    SELECT corridor, avg(CASE WHEN alt_nm <> 0 THEN CAST(alt_nm - cand_nm AS DOUBLE) / alt_nm * 100 END) AS m
    FROM route_pairs GROUP BY corridor
),
route_i AS (
    SELECT e.corridor, y.year,
           CASE WHEN NOT EXISTS (SELECT 1 FROM route_economics r WHERE r.corridor = e.corridor) THEN 0.5
                ELSE 1.0 / (1.0 + exp(-((rm.m - 25.0) / 15.0))) END AS route_index
    FROM ents e CROSS JOIN years y LEFT JOIN route_m rm ON rm.corridor = e.corridor
),
geo_rows AS (SELECT year, packages FROM sanction_counts WHERE year BETWEEN 2014 AND 2024),
geo AS (
    SELECT year, packages,
           CASE WHEN max(packages) OVER () = min(packages) OVER () THEN 1.0
                ELSE 1.0 - CAST(packages - min(packages) OVER () AS DOUBLE) / (max(packages) OVER () - min(packages) OVER ()) END AS geo_risk
    FROM geo_rows
),
aligned AS (
    SELECT e.corridor, y.year, i.ice_index, t.trade_index, r.route_index, g.geo_risk
    FROM ents e CROSS JOIN years y
    LEFT JOIN ice_i i ON i.corridor = e.corridor AND i.year = y.year
    LEFT JOIN trade_i t ON t.corridor = e.corridor AND t.year = y.year
    LEFT JOIN route_i r ON r.corridor = e.corridor AND r.year = y.year
    LEFT JOIN geo g ON g.year = y.year
),
filled AS (
    SELECT corridor, year,
           coalesce(ice_index, median(ice_index) OVER (PARTITION BY corridor)) AS ice_index,
           coalesce(trade_index, median(trade_index) OVER (PARTITION BY corridor)) AS trade_index,
           coalesce(route_index, median(route_index) OVER (PARTITION BY corridor)) AS route_index,
           coalesce(geo_risk, median(geo_risk) OVER (PARTITION BY corridor)) AS geo_risk
    FROM aligned
),
scores AS (
    SELECT corridor, year, ice_index, trade_index, route_index, geo_risk,
           CASE WHEN s < 0 THEN 0.0 WHEN s > 1 THEN 1.0 ELSE s END AS score
    FROM (SELECT *, CAST(0.30 AS DOUBLE) * ice_index + CAST(0.25 AS DOUBLE) * trade_index
                    + CAST(0.25 AS DOUBLE) * route_index + CAST(0.20 AS DOUBLE) * geo_risk AS s FROM filled)
)
