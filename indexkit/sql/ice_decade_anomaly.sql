SELECT region, CAST(year - year % 10 AS INT) AS decade, avg(CAST(anomaly_mkm2 AS DOUBLE)) AS anomaly, count(*) AS n
FROM ice_extent WHERE anomaly_mkm2 IS NOT NULL
GROUP BY region, year - year % 10
