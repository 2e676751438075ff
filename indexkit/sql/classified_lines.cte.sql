-- Every raw ice line with its region, month, parsed year and extent and the
-- first reason it is rejected (NULL for a clean row).
month_files AS (
    SELECT file_name,
           regexp_extract(file_name, '^(?:.*/)?([^/]*)/N_(0[1-9]|1[0-2])_extent_v4\.0\.csv$', 1) AS region,
           CAST(regexp_extract(file_name, '^(?:.*/)?([^/]*)/N_(0[1-9]|1[0-2])_extent_v4\.0\.csv$', 2) AS INT) AS month
    FROM (SELECT DISTINCT file_name FROM ice_lines)
    WHERE regexp_matches(file_name, '^(?:.*/)?([^/]*)/N_(0[1-9]|1[0-2])_extent_v4\.0\.csv$')
),
marked AS (
    SELECT l.*, (trim(l.line, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR starts_with(l.line, '#')) AS skip
    FROM ice_lines l
),
heads AS (
    SELECT m.file_name, m.region, m.month,
           min(k.line_no) FILTER (WHERE NOT k.skip) AS header_line,
           arg_min(k.line, k.line_no) FILTER (WHERE NOT k.skip) AS header
    FROM month_files m JOIN marked k USING (file_name)
    GROUP BY m.file_name, m.region, m.month
),
named AS (
    SELECT file_name, region, month, header_line,
           list_transform(string_split(header, ','),
               lambda x: replace(replace(lower(trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), '-', '_'), ' ', '_')) AS names
    FROM heads
),
located AS (
    SELECT file_name, region, month, header_line, names, CAST(len(names) AS INT) AS header_fields,
           CAST(list_filter(range(1, len(names) + 1), lambda i: contains(names[i], 'year'))[1] AS INT) AS year_pos,
           CAST(list_filter(range(1, len(names) + 1), lambda i: contains(names[i], 'extent'))[1] AS INT) AS extent_pos
    FROM named
),
fielded AS (
    SELECT k.file_name, k.line_no, k.file_modified, h.region, h.month, h.header_line, h.header_fields,
           h.year_pos, h.extent_pos, h.file_name IS NOT NULL AS month_file, k.skip,
           len(string_split(k.line, ',')) AS n,
           trim(string_split(k.line, ',')[h.year_pos], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS year_txt,
           trim(string_split(k.line, ',')[h.extent_pos], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS extent_txt
    FROM marked k LEFT JOIN located h USING (file_name)
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(year_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trunc(CAST(year_txt AS DOUBLE)) AS INT) END AS year,
           CASE WHEN regexp_full_match(extent_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(extent_txt AS DOUBLE) END AS extent
    FROM fielded
),
classified AS (
    SELECT file_name, line_no, file_modified, region, month, year, extent,
           CASE WHEN NOT month_file THEN 'not_month_file'
                WHEN skip THEN 'comment_or_blank'
                WHEN line_no = header_line THEN 'header'
                WHEN year_pos IS NULL OR extent_pos IS NULL THEN 'unusable_file'
                WHEN n > header_fields THEN 'too_many_fields'
                WHEN year IS NULL THEN 'bad_year'
                WHEN extent IS NULL THEN 'bad_extent'
                WHEN extent <= 0 OR extent >= 25 THEN 'out_of_range'
           END AS reason
    FROM parsed
)
