-- For each of those lines, every column of its feed: the text, and whether it is malformed.
-- uses: _csv_fields, _feed_columns
SELECT file_id, feed, line_no, column_name, data_type, place,
       CASE WHEN kind <> 'null' THEN field END AS content,
       kind NOT IN ('null', data_type) AND data_type <> 'string'
         AND NOT (kind = 'int' AND data_type = 'float') AS malformed,
       kind IS NOT NULL AS in_header
FROM (SELECT DISTINCT file_id, feed, line_no FROM _csv_fields)
JOIN _feed_columns USING (feed)
LEFT JOIN _csv_fields USING (file_id, feed, line_no, column_name)
