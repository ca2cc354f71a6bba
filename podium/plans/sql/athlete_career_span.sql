-- Per athlete: first and last games year and distinct games.
WITH p AS (SELECT CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\.0$', '') AS BIGINT) END AS aid, TRY_CAST(regexp_extract(edition, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS INTEGER) AS y, trim(edition_id) AS e FROM athlete_event_results)
SELECT aid AS athlete_id, min(y) AS first_year, max(y) AS last_year, count(DISTINCT e) AS editions, max(y) - min(y) AS span_years
FROM p WHERE aid IS NOT NULL AND y IS NOT NULL GROUP BY aid
