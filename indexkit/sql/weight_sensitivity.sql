WITH {{current_runs}},
steps AS (SELECT unnest(range(2, 15)) AS w),
weighting AS (
    SELECT a.w AS ice, b.w AS trade, c.w AS route, 20 - a.w - b.w - c.w AS geo
    FROM steps a, steps b, steps c WHERE a.w + b.w + c.w <= 18
),
kept AS (
    SELECT corridor, year, ice_index, trade_index, route_index, geo_risk, count(*) OVER (PARTITION BY year) AS ranked
    FROM current_runs
    WHERE ice_index IS NOT NULL AND trade_index IS NOT NULL AND route_index IS NOT NULL AND geo_risk IS NOT NULL
),
ranks AS (
    SELECT corridor, year, ranked, ice = 6 AND trade = 5 AND route = 5 AS usual,
           rank() OVER (
               PARTITION BY year, ice, trade, route
               ORDER BY greatest(0, least(20, ice * ice_index + trade * trade_index + route * route_index + geo * geo_risk)) DESC
           ) AS rank
    FROM kept, weighting
)
SELECT corridor, year, ranked, max(rank) FILTER (usual) AS base_rank, min(rank) AS best_rank, max(rank) AS worst_rank,
       avg(rank) AS mean_rank, avg(CASE WHEN 10 * rank <= ranked THEN 1.0::DOUBLE ELSE 0 END) AS top_share
FROM ranks GROUP BY corridor, year, ranked
