-- Per silver bio id, every value of sex, born and country_noc for the fields that hold more than one value.
WITH b AS (SELECT DISTINCT coalesce(regexp_replace(athlete_id, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS athlete_id, coalesce(regexp_replace(name, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS name, coalesce(regexp_replace(sex, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS sex, coalesce(regexp_replace(born, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS born, coalesce(regexp_replace(height, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS height, coalesce(regexp_replace(weight, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS weight, coalesce(regexp_replace(country, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country, coalesce(regexp_replace(country_noc, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country_noc, coalesce(regexp_replace(description, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS description, coalesce(regexp_replace(special_notes, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS special_notes FROM athlete_bio),
v AS (SELECT athlete_id, 'sex' AS field, sex AS value FROM b UNION ALL SELECT athlete_id, 'born', born FROM b
      UNION ALL SELECT athlete_id, 'country_noc', country_noc FROM b),
c AS (SELECT athlete_id, field, value, count(*) AS silver_rows FROM v GROUP BY athlete_id, field, value)
SELECT athlete_id, field, value, silver_rows, count(*) OVER (PARTITION BY athlete_id, field) AS versions FROM c QUALIFY versions > 1
