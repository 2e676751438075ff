WITH b AS (
    SELECT region, month, avg(CAST(extent_mkm2 AS DOUBLE)) AS baseline
    FROM ice_extent WHERE year BETWEEN 1981 AND 2010 AND extent_mkm2 IS NOT NULL
    GROUP BY region, month
)
SELECT i.region, i.year, i.month, CAST(i.extent_mkm2 AS DOUBLE) AS extent,
       CAST(i.extent_mkm2 AS DOUBLE) - b.baseline AS anomaly
FROM ice_extent i LEFT JOIN b ON b.region = i.region AND b.month = i.month
