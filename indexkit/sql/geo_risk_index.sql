WITH {{composite_scores}}
SELECT year, packages, geo_risk FROM geo
