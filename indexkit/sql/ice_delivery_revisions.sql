WITH {{classified_lines}},
clean AS (SELECT * FROM classified WHERE reason IS NULL)
SELECT year, month, region, count(*) AS rows, count(DISTINCT file_name) AS files,
       min(extent) AS min_extent, max(extent) AS max_extent, max(extent) - min(extent) AS spread,
       arg_max(extent, (file_modified, file_name, line_no)) AS winner_extent
FROM clean GROUP BY year, month, region
