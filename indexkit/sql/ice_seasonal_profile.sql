WITH p AS (
    SELECT * FROM (VALUES ('1979–1999', 1979, 1999), ('2000–2011', 2000, 2011), ('2012–2024', 2012, 2024)) t(period, lo, hi)
)
SELECT i.region, p.period, i.month,
       (['Янв','Фев','Мар','Апр','Май','Июн','Июл','Авг','Сен','Окт','Ноя','Дек'])[i.month] AS month_name,
       avg(CAST(i.extent_mkm2 AS DOUBLE)) AS extent, count(*) AS n
FROM ice_extent i JOIN p ON i.year BETWEEN p.lo AND p.hi
WHERE i.extent_mkm2 IS NOT NULL
GROUP BY i.region, p.period, i.month
