-- Header of every landed file against the columns its bronze table expects.
WITH e AS (SELECT * FROM (VALUES
  ('athlete_bio', ['athlete_id', 'name', 'sex', 'born', 'height', 'weight', 'country', 'country_noc', 'description', 'special_notes']),
  ('athlete_event_results', ['edition', 'edition_id', 'country_noc', 'sport', 'event', 'result_id', 'athlete', 'athlete_id', 'pos', 'medal', 'is_team_sport'])) t(table_name, want)),
h AS (SELECT table_name, file_name, line AS header, string_split(line, ',') AS got FROM landing_lines WHERE line_no = 1)
SELECT h.table_name, h.file_name, h.header, h.got = e.want AS matches,
  list_filter(e.want, lambda x: NOT list_contains(h.got, x)) AS missing, list_filter(h.got, lambda x: NOT list_contains(e.want, x)) AS extra
FROM h JOIN e USING (table_name)
