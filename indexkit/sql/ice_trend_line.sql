WITH {{annual_complete}}
SELECT a.region, a.year, a.extent, f.intercept + f.slope * a.year AS fitted
FROM annual a JOIN fit f USING (region)
WHERE a.extent IS NOT NULL
