WITH {{composite_scores}}, {{annual_complete}}, {{metrics_panel}}
SELECT corridor, count(*) AS n,
       CASE WHEN regr_sxx(volume_mt, ice_extent) > 0 AND regr_syy(volume_mt, ice_extent) > 0
            THEN regr_sxy(volume_mt, ice_extent) / sqrt(regr_sxx(volume_mt, ice_extent) * regr_syy(volume_mt, ice_extent)) END AS r
FROM panel WHERE ice_extent IS NOT NULL AND volume_mt IS NOT NULL
GROUP BY corridor
