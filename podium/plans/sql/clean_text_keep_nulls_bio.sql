-- Cleaning of athlete_bio that keeps NULL as NULL.
SELECT regexp_replace(athlete_id, '[^a-zA-Z0-9,.''" ]', '', 'g') AS athlete_id, regexp_replace(name, '[^a-zA-Z0-9,.''" ]', '', 'g') AS name, regexp_replace(sex, '[^a-zA-Z0-9,.''" ]', '', 'g') AS sex, regexp_replace(born, '[^a-zA-Z0-9,.''" ]', '', 'g') AS born, regexp_replace(height, '[^a-zA-Z0-9,.''" ]', '', 'g') AS height, regexp_replace(weight, '[^a-zA-Z0-9,.''" ]', '', 'g') AS weight, regexp_replace(country, '[^a-zA-Z0-9,.''" ]', '', 'g') AS country, regexp_replace(country_noc, '[^a-zA-Z0-9,.''" ]', '', 'g') AS country_noc, regexp_replace(description, '[^a-zA-Z0-9,.''" ]', '', 'g') AS description, regexp_replace(special_notes, '[^a-zA-Z0-9,.''" ]', '', 'g') AS special_notes FROM athlete_bio
