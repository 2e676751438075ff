WITH {{annual_complete}}
SELECT f.region, CAST(g.i AS INT) AS i,
       f.lo + g.i * CAST(f.hi - f.lo AS DOUBLE) / 49 AS x,
       f.intercept + f.slope * (f.lo + g.i * CAST(f.hi - f.lo AS DOUBLE) / 49) AS fitted
FROM fit f CROSS JOIN range(0, 50) g(i)
