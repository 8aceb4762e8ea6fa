-- uses: _events
SELECT table_name, category, count(*) AS row_count FROM _events GROUP BY ALL
