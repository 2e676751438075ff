WITH m AS (
    SELECT region, year, month, extent_mkm2 < 8.0 AS open FROM ice_extent WHERE extent_mkm2 IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY region, year) = 12
),
runs AS (
    SELECT region, year, min(month) AS a, max(month) AS b FROM (
        SELECT *, month - row_number() OVER (PARTITION BY region, year ORDER BY month) AS g FROM m WHERE open
    ) GROUP BY region, year, g
),
longest AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY region, year ORDER BY b - a DESC, a) = 1),
w AS (
    SELECT y.region, y.year, y.n AS open_months, coalesce(l.b - l.a + 1, 0) AS window_months, l.a AS first_month, l.b AS last_month
    FROM (SELECT region, year, CAST(count(*) FILTER (open) AS INTEGER) AS n FROM m GROUP BY region, year) y
    LEFT JOIN longest l ON l.region = y.region AND l.year = y.year
)
SELECT *, min(window_months) OVER r AS shortest, max(window_months) OVER r AS longest, avg(window_months) OVER r AS mean_months
FROM w WINDOW r AS (PARTITION BY region)
