-- uses: _cells
SELECT feed, column_name, count(machineid) AS row_count,
       count(*) FILTER (lacking) AS missing_required, count(*) FILTER (outside) AS out_of_domain,
       count(DISTINCT machineid) FILTER (lacking OR outside) AS machines_affected,
       missing_required + out_of_domain = 0 AS passed
FROM (
  SELECT feed, column_name, machineid,
         required AND machineid IS NOT NULL AND content IS NULL AS lacking,
         CASE data_type WHEN 'string' THEN NOT list_contains(allowed, content)
           ELSE number < min_value OR number > max_value END AS outside
  FROM stored_schema LEFT JOIN _cells USING (feed, column_name)
)
GROUP BY feed, column_name
