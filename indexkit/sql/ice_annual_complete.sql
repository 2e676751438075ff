WITH {{annual_complete}}
SELECT region, year, extent, anomaly FROM annual
