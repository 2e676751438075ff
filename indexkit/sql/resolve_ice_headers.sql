WITH {{classified_lines}}
SELECT file_name, region, month, header_line,
       names[year_pos] AS year_column, year_pos,
       names[extent_pos] AS extent_column, extent_pos,
       (year_pos IS NOT NULL AND extent_pos IS NOT NULL) AS usable
FROM located
