-- Landed data lines whose cell count differs from their file's header width.
WITH h AS (SELECT file_name, len(string_split(line, ',')) AS header_cells FROM landing_lines WHERE line_no = 1),
c AS (SELECT l.*, CAST(length(regexp_replace(line, '(^|,)"[^"\\]*(\\.[^"\\]*)*("[^,]*)?', '\1Q', 'g')) - length(replace(regexp_replace(line, '(^|,)"[^"\\]*(\\.[^"\\]*)*("[^,]*)?', '\1Q', 'g'), ',', '')) + 1 AS BIGINT) AS cells, CAST(h.header_cells AS BIGINT) AS header_cells FROM landing_lines l JOIN h USING (file_name) WHERE l.line_no > 1)
SELECT table_name, file_name, line_no, cells, header_cells, line FROM c WHERE cells <> header_cells
