WITH {{classified_lines}}
SELECT file_name, line_no, region, year, month, extent
FROM classified
WHERE reason IS NULL
