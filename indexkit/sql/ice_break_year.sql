-- Each candidate year's two lines are fitted to joined points, and their
-- residuals summed point by point.
WITH {{annual_complete}},
points AS (SELECT region, year, extent FROM annual WHERE extent IS NOT NULL),
sides AS (
    SELECT c.region, c.year AS split, p.year >= c.year AS late, p.year, p.extent
    FROM points c JOIN points p ON p.region IS NOT DISTINCT FROM c.region
),
lines AS (
    SELECT region, split, late, count(*) AS n, regr_slope(extent, year) AS slope, avg(extent) AS my, avg(year) AS mx
    FROM sides GROUP BY ALL
),
errors AS (
    SELECT s.region, s.split, sum((s.extent - my - slope * (s.year - mx)) ** 2) AS error,
           min(n) AS fewest, max(slope) FILTER (NOT s.late) AS slope_before, max(slope) FILTER (s.late) AS slope_after, count(*) AS n,
           count(DISTINCT s.late) AS parts
    FROM sides s JOIN lines l ON l.region IS NOT DISTINCT FROM s.region AND l.split = s.split AND l.late = s.late
    GROUP BY ALL
),
best AS (SELECT * FROM errors WHERE fewest >= 5 AND parts = 2 QUALIFY row_number() OVER (PARTITION BY region ORDER BY error, split) = 1),
one AS (
    SELECT region, sum((extent - my - slope * (year - mx)) ** 2) AS error
    FROM points JOIN (SELECT region AS r, regr_slope(extent, year) AS slope, avg(extent) AS my, avg(year) AS mx FROM points GROUP BY ALL) ON r IS NOT DISTINCT FROM region
    GROUP BY ALL
)
SELECT b.region, b.n, b.split AS break_year, b.slope_before * 10 AS decade_before, b.slope_after * 10 AS decade_after,
       one.error AS error_one_line, b.error AS error_two_lines
FROM best b JOIN one ON one.region IS NOT DISTINCT FROM b.region
