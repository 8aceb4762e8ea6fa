-- The non-empty lines of all files, split into fields, beside their file's header.
SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header
FROM (
  SELECT *, [trim(field, '"') FOR field
             IN regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
  FROM (
    SELECT file_id, feed, unnest(lines) AS raw_line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') AS lines FROM csv_files)
  )
  WHERE raw_line <> ''
)
