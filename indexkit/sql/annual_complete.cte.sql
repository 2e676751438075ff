-- Yearly means of complete region years (exactly twelve monthly rows).
annual AS (
    SELECT region, year, avg(extent_mkm2) AS extent, avg(anomaly_mkm2) AS anomaly
    FROM ice_extent GROUP BY region, year HAVING count(month) = 12
),
fit AS (
    SELECT region, count(*) AS n, min(year) AS lo, max(year) AS hi,
           CASE WHEN regr_sxx(extent, year) > 0 THEN regr_sxy(extent, year) / regr_sxx(extent, year) END AS slope,
           avg(extent) - CASE WHEN regr_sxx(extent, year) > 0 THEN regr_sxy(extent, year) / regr_sxx(extent, year) END * avg(year) AS intercept
    FROM annual WHERE extent IS NOT NULL GROUP BY region
)
