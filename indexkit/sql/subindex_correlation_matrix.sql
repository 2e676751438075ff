WITH {{composite_scores}},
long AS (
    SELECT corridor, year, 'ice_index' AS col, ice_index AS v FROM scores
    UNION ALL SELECT corridor, year, 'trade_index', trade_index FROM scores
    UNION ALL SELECT corridor, year, 'route_index', route_index FROM scores
    UNION ALL SELECT corridor, year, 'geo_risk', geo_risk FROM scores
    UNION ALL SELECT corridor, year, 'score', score FROM scores
),
pairs2 AS (
    SELECT a.corridor, a.col AS col_a, b.col AS col_b, a.v AS x, b.v AS y
    FROM long a JOIN long b ON a.corridor = b.corridor AND a.year = b.year
)
SELECT corridor, col_a, col_b,
       CASE WHEN col_a = col_b THEN CASE WHEN regr_sxx(y, x) > 0 THEN 1.0 END
            WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM pairs2 GROUP BY corridor, col_a, col_b
