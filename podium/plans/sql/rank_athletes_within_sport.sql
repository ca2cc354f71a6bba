-- Per sport, athletes with medals ranked; ranks up to ten, ties kept.
WITH d AS (SELECT DISTINCT * FROM athlete_event_results),
p AS (SELECT trim(sport) AS sport, CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\.0$', '') AS BIGINT) END AS aid, CASE WHEN lower(trim(medal)) IN ('gold','silver','bronze') THEN lower(trim(medal)) END AS m FROM d),
c AS (SELECT sport, aid, count(*) FILTER (WHERE m='gold') AS gold, count(*) FILTER (WHERE m='silver') AS silver,
  count(*) FILTER (WHERE m='bronze') AS bronze FROM p WHERE sport IS NOT NULL AND sport <> '' AND aid IS NOT NULL AND m IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY sport ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS rank FROM c)
SELECT sport, aid AS athlete_id, gold, silver, bronze, rank FROM r WHERE rank <= 10
