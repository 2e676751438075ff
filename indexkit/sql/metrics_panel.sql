WITH {{composite_scores}}, {{annual_complete}}, {{metrics_panel}}
SELECT * FROM panel
