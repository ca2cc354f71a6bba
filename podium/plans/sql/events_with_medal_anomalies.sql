-- Individual events with impossible medal counts.
WITH d AS (SELECT DISTINCT * FROM athlete_event_results WHERE lower(trim(is_team_sport)) = 'false'),
p AS (SELECT trim(result_id) AS rid, CASE WHEN lower(trim(medal)) IN ('gold','silver','bronze') THEN lower(trim(medal)) END AS m, CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\.0$', '') AS BIGINT) END AS aid FROM d),
c AS (SELECT rid, count(*) FILTER (WHERE m='gold') AS gold, count(*) FILTER (WHERE m='silver') AS silver,
  count(*) FILTER (WHERE m='bronze') AS bronze, count(DISTINCT aid) AS entrants FROM p WHERE rid IS NOT NULL AND rid <> '' GROUP BY rid)
SELECT rid AS result_id, gold, silver, bronze, entrants FROM c
WHERE (gold = 0 AND (silver > 0 OR bronze > 0)) OR gold > 3 OR silver > 3 OR bronze > 5
