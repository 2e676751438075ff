WITH {{composite_scores}}, {{annual_complete}}, {{metrics_panel}},
f AS (
    SELECT corridor, min(ice_extent) AS lo, max(ice_extent) AS hi,
           CASE WHEN regr_sxx(volume_mt, ice_extent) > 0 THEN regr_sxy(volume_mt, ice_extent) / regr_sxx(volume_mt, ice_extent) END AS slope,
           avg(volume_mt) - CASE WHEN regr_sxx(volume_mt, ice_extent) > 0 THEN regr_sxy(volume_mt, ice_extent) / regr_sxx(volume_mt, ice_extent) END * avg(ice_extent) AS intercept
    FROM panel WHERE ice_extent IS NOT NULL AND volume_mt IS NOT NULL
    GROUP BY corridor
)
SELECT corridor, CAST(g.i AS INT) AS i, lo + g.i * (hi - lo) / 49 AS x,
       intercept + slope * (lo + g.i * (hi - lo) / 49) AS fitted, slope, intercept
FROM f CROSS JOIN range(0, 50) g(i)
