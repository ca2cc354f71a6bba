-- Silver athlete_bio: cleaned text, exact repeats once.
SELECT DISTINCT coalesce(regexp_replace(athlete_id, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS athlete_id, coalesce(regexp_replace(name, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS name, coalesce(regexp_replace(sex, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS sex, coalesce(regexp_replace(born, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS born, coalesce(regexp_replace(height, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS height, coalesce(regexp_replace(weight, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS weight, coalesce(regexp_replace(country, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country, coalesce(regexp_replace(country_noc, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country_noc, coalesce(regexp_replace(description, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS description, coalesce(regexp_replace(special_notes, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS special_notes FROM athlete_bio
