SELECT region, count(*) AS rows, min(year) AS first_year, max(year) AS last_year,
       count(*) FILTER (WHERE extent_mkm2 IS NULL) AS missing_extent,
       count(*) FILTER (WHERE anomaly_mkm2 IS NULL) AS missing_anomaly,
       count(*) FILTER (WHERE source IS NULL) AS missing_source,
       (count(*) FILTER (WHERE extent_mkm2 IS NULL) > 0 OR count(*) FILTER (WHERE anomaly_mkm2 IS NULL) > 0
        OR count(*) FILTER (WHERE source IS NULL) > 0) AS has_gaps
FROM ice_extent GROUP BY region
