-- Clean rows of the batch with their batch anomaly.
{{classified_lines}},
clean AS (SELECT * FROM classified WHERE reason IS NULL),
baseline AS (
    SELECT region, month, avg(extent) AS baseline
    FROM clean WHERE year BETWEEN 1981 AND 2010
    GROUP BY region, month
),
series AS (
    SELECT c.file_name, c.line_no, c.year, c.month, c.region, c.extent AS extent_mkm2,
           c.extent - b.baseline AS anomaly_mkm2, 'NSIDC Sea Ice Index v4' AS source, c.file_modified
    FROM clean c LEFT JOIN baseline b USING (region, month)
),
winners AS (
    SELECT year, month, region, w.extent_mkm2, w.anomaly_mkm2, w.file_name, w.line_no
    FROM (
        SELECT year, month, region,
               arg_max({'extent_mkm2': extent_mkm2, 'anomaly_mkm2': anomaly_mkm2, 'file_name': file_name, 'line_no': line_no},
                       (file_modified, file_name, line_no)) AS w
        FROM series GROUP BY year, month, region
    )
)
