SELECT region, year, extent_mkm2, anomaly_mkm2 FROM ice_extent WHERE month = 9
