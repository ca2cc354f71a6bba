-- Averages per bio country code and sex with pair and athlete counts.
WITH r AS (SELECT DISTINCT coalesce(regexp_replace(edition, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS edition, coalesce(regexp_replace(edition_id, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS edition_id, coalesce(regexp_replace(country_noc, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country_noc, coalesce(regexp_replace(sport, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS sport, coalesce(regexp_replace(event, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS event, coalesce(regexp_replace(result_id, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS result_id, coalesce(regexp_replace(athlete, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS athlete, coalesce(regexp_replace(athlete_id, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS athlete_id, coalesce(regexp_replace(pos, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS pos, coalesce(regexp_replace(medal, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS medal, coalesce(regexp_replace(is_team_sport, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS is_team_sport FROM athlete_event_results),
b AS (SELECT DISTINCT coalesce(regexp_replace(athlete_id, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS athlete_id, coalesce(regexp_replace(name, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS name, coalesce(regexp_replace(sex, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS sex, coalesce(regexp_replace(born, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS born, coalesce(regexp_replace(height, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS height, coalesce(regexp_replace(weight, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS weight, coalesce(regexp_replace(country, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country, coalesce(regexp_replace(country_noc, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country_noc, coalesce(regexp_replace(description, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS description, coalesce(regexp_replace(special_notes, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS special_notes FROM athlete_bio)
SELECT b.country_noc, b.sex, count(*) AS pairs, count(DISTINCT r.athlete_id) AS athletes,
       avg(TRY_CAST(b.height AS DOUBLE)) AS avg_height, avg(TRY_CAST(b.weight AS DOUBLE)) AS avg_weight
FROM r JOIN b ON r.athlete_id = b.athlete_id GROUP BY ALL
