-- uses: _csv_lines, _csv_values
SELECT file_id, line_no, feed,
       CASE WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN malformed_column IS NOT NULL THEN 'malformed'
            WHEN missing_column IS NOT NULL THEN 'missing_key' END AS reason,
       coalesce(malformed_column, missing_column) AS column_name, raw_line
FROM _csv_lines
LEFT JOIN (
  SELECT file_id, line_no, arg_min(column_name, place) FILTER (malformed) AS malformed_column,
         arg_min(column_name, place)
           FILTER (content IS NULL AND column_name IN ('datetime', 'machineid')) AS missing_column
  FROM _csv_values GROUP BY file_id, line_no
) USING (file_id, line_no)
WHERE line_no > 1 AND reason IS NOT NULL
