-- uses: csv_load_tables, csv_rejected_lines
SELECT file_id, feed, count(line_no) AS loaded_rows,
       (SELECT count(*) FROM csv_rejected_lines r WHERE r.file_id = f.file_id) AS rejected_rows,
       min(datetime) AS first_time, max(datetime) AS last_time
FROM csv_files f LEFT JOIN csv_load_tables USING (file_id, feed) GROUP BY file_id, feed
