-- Each field of the data lines that are as wide as their header, with the first kind that fits it.
-- uses: _csv_lines
SELECT *, CASE
  WHEN field IN ('', 'NA', 'NaN') THEN 'null'
  WHEN regexp_full_match(field, '[+-]?\d+') AND TRY_CAST(field AS BIGINT) IS NOT NULL THEN 'int'
  WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(TRY_CAST(field AS DOUBLE)) THEN 'float'
  WHEN strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = field
    AND field >= '0001' THEN 'timestamp'
  ELSE 'string' END AS kind
FROM (
  SELECT file_id, feed, line_no, unnest(header) AS column_name, unnest(fields) AS field
  FROM _csv_lines WHERE line_no > 1 AND len(fields) = len(header)
)
