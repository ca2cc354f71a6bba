-- Athletes with two or more competing country codes.
WITH d AS (SELECT DISTINCT * FROM athlete_event_results),
p AS (SELECT CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\.0$', '') AS BIGINT) END AS aid, upper(trim(country_noc)) AS code FROM d),
c AS (SELECT aid, list_sort(list(DISTINCT code)) AS codes, count(*) AS entries FROM p WHERE aid IS NOT NULL AND code IS NOT NULL AND code <> '' GROUP BY aid)
SELECT aid AS athlete_id, codes, CAST(len(codes) AS INTEGER) AS n_codes, entries FROM c WHERE len(codes) >= 2
