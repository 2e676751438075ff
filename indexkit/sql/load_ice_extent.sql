WITH {{batch_series}},
updated AS (
    SELECT t.year, t.month, t.region,
           CASE WHEN w.year IS NOT NULL THEN CAST(CAST(w.extent_mkm2 AS VARCHAR) AS DECIMAL(8,4)) ELSE t.extent_mkm2 END AS extent_mkm2,
           CASE WHEN w.year IS NOT NULL THEN CAST(CAST(w.anomaly_mkm2 AS VARCHAR) AS DECIMAL(8,4)) ELSE t.anomaly_mkm2 END AS anomaly_mkm2,
           t.source,
           CASE WHEN w.year IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE t.loaded_at END AS loaded_at
    FROM ice_extent t
    LEFT JOIN winners w ON t.year = w.year AND t.month = w.month AND t.region = w.region
)
SELECT * FROM updated
UNION ALL
SELECT w.year, w.month, w.region, CAST(CAST(w.extent_mkm2 AS VARCHAR) AS DECIMAL(8,4)), CAST(CAST(w.anomaly_mkm2 AS VARCHAR) AS DECIMAL(8,4)),
       'NSIDC Sea Ice Index v4', TIMESTAMP '2025-01-01 00:00:00'
FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM ice_extent t WHERE t.year = w.year AND t.month = w.month AND t.region = w.region)
