-- uses: _feed_columns, _cells
SELECT feed, column_name, data_type,
       count(machineid) > 0 AND count(machineid) = count(content) AS required,
       count(machineid) - count(content) AS missing,
       CASE WHEN count(DISTINCT content) BETWEEN 1 AND 100 THEN
         list_sort(list(DISTINCT content) FILTER (data_type = 'string' AND content IS NOT NULL))
       END AS allowed
FROM _feed_columns LEFT JOIN _cells USING (feed, column_name)
GROUP BY feed, column_name, data_type
