-- uses: _csv_lines, _csv_fields
SELECT feed, column_name,
       CASE WHEN int_values + float_values + timestamp_values + string_values = 0 THEN NULL
            WHEN float_values + timestamp_values + string_values = 0 THEN 'int'
            WHEN timestamp_values + string_values = 0 THEN 'float'
            WHEN int_values + float_values + string_values = 0 THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       * EXCLUDE (feed, column_name)
FROM (
  SELECT feed, column_name, count(DISTINCT file_id) AS file_count,
         count(*) FILTER (kind = 'null') AS null_values,
         count(*) FILTER (kind = 'int') AS int_values,
         count(*) FILTER (kind = 'float') AS float_values,
         count(*) FILTER (kind = 'timestamp') AS timestamp_values,
         count(*) FILTER (kind = 'string') AS string_values
  FROM (SELECT file_id, feed, unnest(header) AS column_name FROM _csv_lines WHERE line_no = 1)
  LEFT JOIN _csv_fields USING (file_id, feed, column_name)
  GROUP BY feed, column_name
)
