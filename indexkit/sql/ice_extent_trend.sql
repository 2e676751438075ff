WITH {{annual_complete}}
SELECT region, n, slope, intercept, slope * 10 AS per_decade FROM fit
