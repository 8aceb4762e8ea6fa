-- uses: _csv_values, csv_rejected_lines
SELECT file_id, line_no, feed,
       (max(content) FILTER (column_name = 'machineid'))::BIGINT AS machineid,
       (max(content) FILTER (column_name = 'datetime'))::TIMESTAMP AS datetime,
       (max(content) FILTER (column_name = 'volt'))::DOUBLE AS volt,
       (max(content) FILTER (column_name = 'rotate'))::DOUBLE AS rotate,
       (max(content) FILTER (column_name = 'pressure'))::DOUBLE AS pressure,
       (max(content) FILTER (column_name = 'vibration'))::DOUBLE AS vibration,
       max(content) FILTER (data_type = 'string') AS category,
       (max(content) FILTER (column_name = 'age'))::BIGINT AS age
FROM _csv_values ANTI JOIN csv_rejected_lines USING (file_id, line_no)
GROUP BY file_id, line_no, feed
