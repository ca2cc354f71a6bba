-- Medal table per games edition and competing country code, ranked within the edition.
WITH d AS (SELECT DISTINCT * FROM athlete_event_results),
p AS (SELECT trim(edition) AS edition, upper(trim(country_noc)) AS noc, CASE WHEN lower(trim(medal)) IN ('gold','silver','bronze') THEN lower(trim(medal)) END AS m FROM d),
c AS (SELECT edition, noc, count(*) FILTER (WHERE m='gold') AS gold, count(*) FILTER (WHERE m='silver') AS silver,
  count(*) FILTER (WHERE m='bronze') AS bronze FROM p
  WHERE edition IS NOT NULL AND edition <> '' AND noc IS NOT NULL AND noc <> '' AND m IS NOT NULL GROUP BY ALL)
SELECT edition, noc AS country_noc, gold, silver, bronze, gold + silver + bronze AS total,
  CAST(rank() OVER (PARTITION BY edition ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS rank FROM c
