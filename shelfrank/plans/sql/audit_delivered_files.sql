-- uses: delivered_columns, delivered_lines
SELECT file_id, f.file_name, missing_columns, count(line_no) AS data_lines,
       count(*) FILTER (fault = 'wrong_width') AS wrong_width,
       count(*) FILTER (fault = 'bad_value') AS bad_value,
       count(*) FILTER (fault = 'missing_value') AS missing_value,
       count(line_no) FILTER (fault IS NULL) AS valid_lines
FROM delivered_files f
JOIN (SELECT file_id, (count(*) - count(place))::INT AS missing_columns
      FROM delivered_columns GROUP BY ALL) USING (file_id)
LEFT JOIN delivered_lines USING (file_id)
GROUP BY ALL
