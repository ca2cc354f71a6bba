-- Results without an athlete id, and the athletes that share their name and country.
WITH p AS (SELECT upper(nullif(regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS k, upper(nullif(regexp_replace(country_noc, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS c, CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\.0$', '') AS BIGINT) END AS id FROM athlete_bio),
u AS (SELECT k, c, count(DISTINCT id) AS candidates, min(id) AS id FROM p WHERE id IS NOT NULL AND k IS NOT NULL AND c IS NOT NULL GROUP BY ALL),
r AS (SELECT DISTINCT * FROM athlete_event_results WHERE (CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\.0$', '') AS BIGINT) END) IS NULL)
SELECT r.*, coalesce(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN id END AS recovered_id
FROM r LEFT JOIN u ON k = upper(nullif(regexp_replace(athlete, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AND c = upper(nullif(regexp_replace(r.country_noc, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''))
