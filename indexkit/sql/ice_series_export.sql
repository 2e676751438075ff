WITH {{batch_series}}
SELECT file_name, line_no, year, month, region, extent_mkm2, anomaly_mkm2, source
FROM series
