-- Ages at the games per sport and sex, from ids whose bio rows agree on birth year and sex.
WITH b AS (SELECT CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\.0$', '') AS BIGINT) END AS aid, TRY_CAST(regexp_extract(born, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS INTEGER) AS born_year,
    CASE WHEN lower(trim(sex)) IN ('m', 'male') THEN 'Male' WHEN lower(trim(sex)) IN ('f', 'female') THEN 'Female' END AS sex FROM athlete_bio),
u AS (SELECT aid, min(born_year) AS born_year, min(sex) AS sex FROM b WHERE aid IS NOT NULL AND born_year IS NOT NULL GROUP BY aid
      HAVING count(DISTINCT born_year) = 1 AND count(DISTINCT coalesce(sex, '?')) = 1 AND min(sex) IS NOT NULL),
r AS (SELECT DISTINCT * FROM athlete_event_results),
p AS (SELECT CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\.0$', '') AS BIGINT) END AS aid, TRY_CAST(regexp_extract(edition, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS INTEGER) AS gy, trim(sport) AS sport FROM r)
SELECT p.sport, u.sex, count(*) AS entries, avg(p.gy - u.born_year) AS avg_age, CAST(min(p.gy - u.born_year) AS INTEGER) AS min_age, CAST(max(p.gy - u.born_year) AS INTEGER) AS max_age
FROM p JOIN u USING (aid) WHERE p.sport IS NOT NULL AND p.gy IS NOT NULL GROUP BY ALL
