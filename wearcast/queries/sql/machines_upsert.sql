-- uses: csv_load_tables
SELECT machineid,
       CASE WHEN file_id IS NULL THEN m.model ELSE u.category END AS model,
       CASE WHEN file_id IS NULL THEN m.age ELSE u.age END AS age,
       file_id,
       CASE WHEN m.machineid IS NULL THEN 'inserted'
            WHEN file_id IS NULL THEN 'kept'
            WHEN u.category IS DISTINCT FROM m.model OR u.age IS DISTINCT FROM m.age THEN 'updated'
            ELSE 'kept' END AS outcome
FROM machines m
FULL JOIN (
  SELECT * FROM csv_load_tables JOIN csv_files USING (file_id, feed) WHERE feed = 'machines'
  QUALIFY row_number()
    OVER (PARTITION BY machineid ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
) u USING (machineid)
