-- The ten athletes with most gold, then silver, then bronze, then smaller id; every row counts.
WITH p AS (SELECT CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\.0$', '') AS BIGINT) END AS aid, CASE WHEN lower(trim(medal)) IN ('gold','silver','bronze') THEN lower(trim(medal)) END AS m FROM athlete_event_results),
c AS (SELECT aid, count(*) FILTER (WHERE m='gold') AS gold, count(*) FILTER (WHERE m='silver') AS silver,
  count(*) FILTER (WHERE m='bronze') AS bronze FROM p WHERE aid IS NOT NULL AND m IS NOT NULL GROUP BY aid)
SELECT CAST(row_number() OVER (ORDER BY gold DESC, silver DESC, bronze DESC, aid) AS INTEGER) AS rank, aid AS athlete_id, gold, silver, bronze
FROM c ORDER BY rank LIMIT 10
