-- One typed row per distinct result row, with its athlete's sex, age and build.
WITH b AS (SELECT CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\.0$', '') AS BIGINT) END AS athlete_id, nullif(regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS name, CASE WHEN lower(nullif(regexp_replace(sex, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) IN ('m', 'male') THEN 'Male' WHEN lower(nullif(regexp_replace(sex, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) IN ('f', 'female') THEN 'Female' END AS sex, TRY_CAST(regexp_extract(born, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS INTEGER) AS birth_year,
    CASE WHEN TRY_CAST(nullif(regexp_replace(height, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS DOUBLE) BETWEEN 100 AND 250 THEN TRY_CAST(nullif(regexp_replace(height, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS DOUBLE) END AS height, CASE WHEN TRY_CAST(nullif(regexp_replace(weight, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS DOUBLE) BETWEEN 20 AND 250 THEN TRY_CAST(nullif(regexp_replace(weight, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS DOUBLE) END AS weight, upper(nullif(regexp_replace(country_noc, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS country_noc
  FROM (SELECT DISTINCT * FROM athlete_bio)),
m_name AS (SELECT athlete_id, arg_min(name, (-n, name)) AS name, count(*) > 1 AS c_name FROM (SELECT athlete_id, name, count(*) AS n FROM b WHERE name IS NOT NULL GROUP BY ALL) GROUP BY athlete_id),
m_sex AS (SELECT athlete_id, arg_min(sex, (-n, sex)) AS sex, count(*) > 1 AS c_sex FROM (SELECT athlete_id, sex, count(*) AS n FROM b WHERE sex IS NOT NULL GROUP BY ALL) GROUP BY athlete_id),
m_birth_year AS (SELECT athlete_id, arg_min(birth_year, (-n, birth_year)) AS birth_year, count(*) > 1 AS c_birth_year FROM (SELECT athlete_id, birth_year, count(*) AS n FROM b WHERE birth_year IS NOT NULL GROUP BY ALL) GROUP BY athlete_id),
m_height AS (SELECT athlete_id, arg_min(height, (-n, height)) AS height, count(*) > 1 AS c_height FROM (SELECT athlete_id, height, count(*) AS n FROM b WHERE height IS NOT NULL GROUP BY ALL) GROUP BY athlete_id),
m_weight AS (SELECT athlete_id, arg_min(weight, (-n, weight)) AS weight, count(*) > 1 AS c_weight FROM (SELECT athlete_id, weight, count(*) AS n FROM b WHERE weight IS NOT NULL GROUP BY ALL) GROUP BY athlete_id),
m_country_noc AS (SELECT athlete_id, arg_min(country_noc, (-n, country_noc)) AS country_noc, count(*) > 1 AS c_country_noc FROM (SELECT athlete_id, country_noc, count(*) AS n FROM b WHERE country_noc IS NOT NULL GROUP BY ALL) GROUP BY athlete_id),
dimension AS (SELECT athlete_id, name, sex, birth_year, height, weight, country_noc, bio_rows,
    coalesce(c_name, false)::INT + coalesce(c_sex, false)::INT + coalesce(c_birth_year, false)::INT + coalesce(c_height, false)::INT + coalesce(c_weight, false)::INT + coalesce(c_country_noc, false)::INT AS conflicts
  FROM (SELECT athlete_id, count(*) AS bio_rows FROM b WHERE athlete_id IS NOT NULL GROUP BY athlete_id)
  LEFT JOIN m_name USING (athlete_id) LEFT JOIN m_sex USING (athlete_id) LEFT JOIN m_birth_year USING (athlete_id)
  LEFT JOIN m_height USING (athlete_id) LEFT JOIN m_weight USING (athlete_id) LEFT JOIN m_country_noc USING (athlete_id)),
results AS (SELECT CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\.0$', '') AS BIGINT) END AS athlete_id, TRY_CAST(regexp_extract(edition, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS INTEGER) AS games_year, upper(nullif(regexp_replace(country_noc, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS country_noc,
    nullif(regexp_replace(sport, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS sport, nullif(regexp_replace(event, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS event, nullif(regexp_replace(result_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS result_id,
    CASE WHEN regexp_full_match(nullif(regexp_replace(pos, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '=?[0-9]+') THEN TRY_CAST(ltrim(nullif(regexp_replace(pos, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '=') AS INTEGER) END AS place,
    CASE lower(nullif(regexp_replace(medal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END AS medal
  FROM (SELECT DISTINCT * FROM athlete_event_results)),
typed AS (SELECT r.*, d.sex, r.games_year - d.birth_year AS age, d.height, d.weight FROM results r LEFT JOIN dimension d USING (athlete_id))
SELECT * FROM typed
