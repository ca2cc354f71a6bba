-- Per landed file: lines, data rows, header width, short and long rows.
WITH h AS (SELECT file_name, CAST(len(string_split(line, ',')) AS BIGINT) AS header_cells FROM landing_lines WHERE line_no = 1),
c AS (SELECT l.*, length(regexp_replace(line, '(^|,)"[^"\\]*(\\.[^"\\]*)*("[^,]*)?', '\1Q', 'g')) - length(replace(regexp_replace(line, '(^|,)"[^"\\]*(\\.[^"\\]*)*("[^,]*)?', '\1Q', 'g'), ',', '')) + 1 AS cells FROM landing_lines l)
SELECT any_value(c.table_name) AS table_name, c.file_name, count(*) AS lines, count(*) - 1 AS data_rows, any_value(h.header_cells) AS header_cells,
  count(*) FILTER (WHERE c.line_no > 1 AND c.cells < h.header_cells) AS short_rows, count(*) FILTER (WHERE c.line_no > 1 AND c.cells > h.header_cells) AS long_rows
FROM c JOIN h USING (file_name) GROUP BY c.file_name
