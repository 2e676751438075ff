WITH {{classified_lines}}
SELECT c.file_name, m.region, m.month,
       count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason = 'comment_or_blank') AS comment_or_blank,
       count(*) FILTER (WHERE reason = 'header') AS header,
       count(*) FILTER (WHERE reason = 'unusable_file') AS unusable_file,
       count(*) FILTER (WHERE reason = 'too_many_fields') AS too_many_fields,
       count(*) FILTER (WHERE reason = 'bad_year') AS bad_year,
       count(*) FILTER (WHERE reason = 'bad_extent') AS bad_extent,
       count(*) FILTER (WHERE reason = 'out_of_range') AS out_of_range,
       count(*) FILTER (WHERE reason = 'not_month_file') AS not_month_file
FROM classified c LEFT JOIN month_files m USING (file_name)
GROUP BY c.file_name, m.region, m.month
