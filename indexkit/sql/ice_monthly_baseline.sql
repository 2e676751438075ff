SELECT region, month, avg(CAST(extent_mkm2 AS DOUBLE)) AS baseline, count(extent_mkm2) AS n
FROM ice_extent
WHERE year BETWEEN 1981 AND 2010 AND extent_mkm2 IS NOT NULL
GROUP BY region, month
