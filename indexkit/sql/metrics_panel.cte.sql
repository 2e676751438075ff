-- Scores joined with total volume and complete-year mean extent.
panel AS (
    SELECT s.corridor, s.year, s.ice_index, s.trade_index, s.route_index, s.geo_risk, s.score,
           CAST(sh.volume_mt AS DOUBLE) AS volume_mt, a.extent AS ice_extent
    FROM scores s
    JOIN total_rows sh ON sh.corridor = s.corridor AND sh.year = s.year
    JOIN annual a ON a.region = s.corridor AND a.year = s.year
)
