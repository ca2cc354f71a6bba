-- Medal table per competing country code with shared ranks.
WITH d AS (SELECT DISTINCT * FROM athlete_event_results),
p AS (SELECT upper(trim(country_noc)) AS noc, CASE WHEN lower(trim(medal)) IN ('gold','silver','bronze') THEN lower(trim(medal)) END AS m FROM d),
c AS (SELECT noc, count(*) FILTER (WHERE m='gold') AS gold, count(*) FILTER (WHERE m='silver') AS silver,
  count(*) FILTER (WHERE m='bronze') AS bronze FROM p WHERE noc IS NOT NULL AND noc <> '' AND m IS NOT NULL GROUP BY noc)
SELECT noc AS country_noc, gold, silver, bronze, gold + silver + bronze AS total,
  CAST(rank() OVER (ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS rank FROM c
