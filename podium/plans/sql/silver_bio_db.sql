-- Silver of the typed database table: text cleaned, typed columns kept, repeats once.
SELECT DISTINCT athlete_id, coalesce(regexp_replace(name, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS name, coalesce(regexp_replace(sex, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS sex, born, height, weight, coalesce(regexp_replace(country, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country, coalesce(regexp_replace(country_noc, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country_noc, coalesce(regexp_replace(description, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS description, coalesce(regexp_replace(special_notes, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS special_notes FROM athlete_bio_db
