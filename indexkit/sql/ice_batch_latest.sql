WITH {{batch_series}}
SELECT year, month, region, extent_mkm2, anomaly_mkm2, file_name, line_no
FROM winners
