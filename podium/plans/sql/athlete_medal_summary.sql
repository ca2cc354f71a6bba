-- Per athlete: distinct entries, medal counts and sports.
WITH d AS (SELECT DISTINCT * FROM athlete_event_results),
p AS (SELECT CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\.0$', '') AS BIGINT) END AS aid, CASE WHEN lower(trim(medal)) IN ('gold','silver','bronze') THEN lower(trim(medal)) END AS m, trim(sport) AS s FROM d)
SELECT aid AS athlete_id, count(*) AS entries, count(*) FILTER (WHERE m='gold') AS gold,
  count(*) FILTER (WHERE m='silver') AS silver, count(*) FILTER (WHERE m='bronze') AS bronze, count(DISTINCT s) AS sports
FROM p WHERE aid IS NOT NULL GROUP BY aid
