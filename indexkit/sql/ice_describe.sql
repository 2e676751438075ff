WITH m AS (
    SELECT region, 'extent_mkm2' AS measure, CAST(extent_mkm2 AS DOUBLE) AS v FROM ice_extent
    UNION ALL
    SELECT region, 'anomaly_mkm2', CAST(anomaly_mkm2 AS DOUBLE) FROM ice_extent
)
SELECT region, measure, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM m GROUP BY region, measure
