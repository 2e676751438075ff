SELECT region, rank, year, month, extent_mkm2, anomaly_mkm2 FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY year, month) AS INT) AS rank FROM ice_extent
) WHERE rank <= 10
