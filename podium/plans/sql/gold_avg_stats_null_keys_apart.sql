-- Gold averages with NULL kept apart: NULL ids join nothing, NULL keys group apart.
WITH r AS (SELECT DISTINCT regexp_replace(edition, '[^a-zA-Z0-9,.''" ]', '', 'g') AS edition, regexp_replace(edition_id, '[^a-zA-Z0-9,.''" ]', '', 'g') AS edition_id, regexp_replace(country_noc, '[^a-zA-Z0-9,.''" ]', '', 'g') AS country_noc, regexp_replace(sport, '[^a-zA-Z0-9,.''" ]', '', 'g') AS sport, regexp_replace(event, '[^a-zA-Z0-9,.''" ]', '', 'g') AS event, regexp_replace(result_id, '[^a-zA-Z0-9,.''" ]', '', 'g') AS result_id, regexp_replace(athlete, '[^a-zA-Z0-9,.''" ]', '', 'g') AS athlete, regexp_replace(athlete_id, '[^a-zA-Z0-9,.''" ]', '', 'g') AS athlete_id, regexp_replace(pos, '[^a-zA-Z0-9,.''" ]', '', 'g') AS pos, regexp_replace(medal, '[^a-zA-Z0-9,.''" ]', '', 'g') AS medal, regexp_replace(is_team_sport, '[^a-zA-Z0-9,.''" ]', '', 'g') AS is_team_sport FROM athlete_event_results),
b AS (SELECT DISTINCT regexp_replace(athlete_id, '[^a-zA-Z0-9,.''" ]', '', 'g') AS athlete_id, regexp_replace(name, '[^a-zA-Z0-9,.''" ]', '', 'g') AS name, regexp_replace(sex, '[^a-zA-Z0-9,.''" ]', '', 'g') AS sex, regexp_replace(born, '[^a-zA-Z0-9,.''" ]', '', 'g') AS born, regexp_replace(height, '[^a-zA-Z0-9,.''" ]', '', 'g') AS height, regexp_replace(weight, '[^a-zA-Z0-9,.''" ]', '', 'g') AS weight, regexp_replace(country, '[^a-zA-Z0-9,.''" ]', '', 'g') AS country, regexp_replace(country_noc, '[^a-zA-Z0-9,.''" ]', '', 'g') AS country_noc, regexp_replace(description, '[^a-zA-Z0-9,.''" ]', '', 'g') AS description, regexp_replace(special_notes, '[^a-zA-Z0-9,.''" ]', '', 'g') AS special_notes FROM athlete_bio)
SELECT r.sport, r.medal, b.sex, b.country_noc,
       avg(TRY_CAST(b.height AS DOUBLE)) AS avg_height, avg(TRY_CAST(b.weight AS DOUBLE)) AS avg_weight
FROM r JOIN b ON r.athlete_id = b.athlete_id GROUP BY ALL
