SELECT region, year, count(month) AS months, count(month) = 12 AS complete
FROM ice_extent GROUP BY region, year
