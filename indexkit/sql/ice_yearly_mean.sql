SELECT region, year, count(*) AS months,
       avg(extent_mkm2) AS extent, avg(anomaly_mkm2) AS anomaly
FROM ice_extent GROUP BY region, year
