-- Gaps, blanks, distinct, altered and most frequent values of every bronze column.
WITH v AS (
  SELECT 'athlete_bio' AS table_name, 'athlete_id' AS column_name, athlete_id AS v FROM athlete_bio
  UNION ALL
  SELECT 'athlete_bio' AS table_name, 'name' AS column_name, name AS v FROM athlete_bio
  UNION ALL
  SELECT 'athlete_bio' AS table_name, 'sex' AS column_name, sex AS v FROM athlete_bio
  UNION ALL
  SELECT 'athlete_bio' AS table_name, 'born' AS column_name, born AS v FROM athlete_bio
  UNION ALL
  SELECT 'athlete_bio' AS table_name, 'height' AS column_name, height AS v FROM athlete_bio
  UNION ALL
  SELECT 'athlete_bio' AS table_name, 'weight' AS column_name, weight AS v FROM athlete_bio
  UNION ALL
  SELECT 'athlete_bio' AS table_name, 'country' AS column_name, country AS v FROM athlete_bio
  UNION ALL
  SELECT 'athlete_bio' AS table_name, 'country_noc' AS column_name, country_noc AS v FROM athlete_bio
  UNION ALL
  SELECT 'athlete_bio' AS table_name, 'description' AS column_name, description AS v FROM athlete_bio
  UNION ALL
  SELECT 'athlete_bio' AS table_name, 'special_notes' AS column_name, special_notes AS v FROM athlete_bio
  UNION ALL
  SELECT 'athlete_event_results' AS table_name, 'edition' AS column_name, edition AS v FROM athlete_event_results
  UNION ALL
  SELECT 'athlete_event_results' AS table_name, 'edition_id' AS column_name, edition_id AS v FROM athlete_event_results
  UNION ALL
  SELECT 'athlete_event_results' AS table_name, 'country_noc' AS column_name, country_noc AS v FROM athlete_event_results
  UNION ALL
  SELECT 'athlete_event_results' AS table_name, 'sport' AS column_name, sport AS v FROM athlete_event_results
  UNION ALL
  SELECT 'athlete_event_results' AS table_name, 'event' AS column_name, event AS v FROM athlete_event_results
  UNION ALL
  SELECT 'athlete_event_results' AS table_name, 'result_id' AS column_name, result_id AS v FROM athlete_event_results
  UNION ALL
  SELECT 'athlete_event_results' AS table_name, 'athlete' AS column_name, athlete AS v FROM athlete_event_results
  UNION ALL
  SELECT 'athlete_event_results' AS table_name, 'athlete_id' AS column_name, athlete_id AS v FROM athlete_event_results
  UNION ALL
  SELECT 'athlete_event_results' AS table_name, 'pos' AS column_name, pos AS v FROM athlete_event_results
  UNION ALL
  SELECT 'athlete_event_results' AS table_name, 'medal' AS column_name, medal AS v FROM athlete_event_results
  UNION ALL
  SELECT 'athlete_event_results' AS table_name, 'is_team_sport' AS column_name, is_team_sport AS v FROM athlete_event_results),
n AS (SELECT table_name, column_name, v, count(*) AS n FROM v GROUP BY ALL)
SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS row_count, CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS nulls,
  CAST(coalesce(sum(n) FILTER (regexp_full_match(v, '[\s\p{Z}]*')), 0) AS BIGINT) AS blanks, count(v) AS distinct_values,
  CAST(coalesce(sum(n) FILTER (regexp_replace(v, '[^a-zA-Z0-9,.''" ]', '', 'g') <> v), 0) AS BIGINT) AS altered,
  CAST(max(length(v)) AS INTEGER) AS max_length, arg_min(v, (-n, v)) FILTER (v IS NOT NULL) AS top_value, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM n GROUP BY ALL
