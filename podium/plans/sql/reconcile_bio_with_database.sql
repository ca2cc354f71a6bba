-- Which facts of the lake's and the database's athletes agree.
WITH l AS (SELECT CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\.0$', '') AS BIGINT) END AS athlete_id, upper(nullif(regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS name, CASE WHEN lower(nullif(regexp_replace(sex, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) IN ('m', 'male') THEN 'Male' WHEN lower(nullif(regexp_replace(sex, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) IN ('f', 'female') THEN 'Female' END AS sex, TRY_CAST(regexp_extract(born, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS INTEGER) AS birth_year, upper(nullif(regexp_replace(country_noc, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS country_noc, CASE WHEN TRY_CAST(nullif(regexp_replace(height, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS DOUBLE) BETWEEN 100 AND 250 THEN TRY_CAST(nullif(regexp_replace(height, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS DOUBLE) END AS height, CASE WHEN TRY_CAST(nullif(regexp_replace(weight, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS DOUBLE) BETWEEN 20 AND 250 THEN TRY_CAST(nullif(regexp_replace(weight, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS DOUBLE) END AS weight FROM athlete_bio),
d AS (SELECT athlete_id, upper(nullif(regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS name, CASE WHEN lower(nullif(regexp_replace(sex, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) IN ('m', 'male') THEN 'Male' WHEN lower(nullif(regexp_replace(sex, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) IN ('f', 'female') THEN 'Female' END AS sex, year(born) AS birth_year, upper(nullif(regexp_replace(country_noc, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS country_noc,
    CASE WHEN height BETWEEN 100 AND 250 THEN height END AS height, CASE WHEN weight BETWEEN 20 AND 250 THEN weight END AS weight FROM athlete_bio_db),
both_sides AS (SELECT coalesce(l.athlete_id, d.athlete_id) AS athlete_id, l.athlete_id IS NOT NULL AS l, d.athlete_id IS NOT NULL AS d,
    l.name = d.name AS name, l.sex = d.sex AS sex, l.birth_year = d.birth_year AS birth_year, l.country_noc = d.country_noc AS country_noc,
    abs(l.height - d.height) < 0.75 AS height, abs(l.weight - d.weight) < 0.75 AS weight
  FROM (SELECT DISTINCT * FROM l WHERE athlete_id >= 1) l FULL JOIN (SELECT DISTINCT * FROM d WHERE athlete_id >= 1) d ON l.athlete_id = d.athlete_id)
SELECT athlete_id, bool_or(l) AS in_lake, bool_or(d) AS in_database, bool_or(name) AS same_name, bool_or(sex) AS same_sex, bool_or(birth_year) AS same_birth_year,
  bool_or(country_noc) AS same_country_noc, bool_or(height) AS same_height, bool_or(weight) AS same_weight FROM both_sides GROUP BY athlete_id
