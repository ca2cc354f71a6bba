-- Gold averages with the typed database table as the athlete dimension.
WITH r AS (SELECT DISTINCT coalesce(regexp_replace(edition, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS edition, coalesce(regexp_replace(edition_id, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS edition_id, coalesce(regexp_replace(country_noc, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country_noc, coalesce(regexp_replace(sport, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS sport, coalesce(regexp_replace(event, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS event, coalesce(regexp_replace(result_id, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS result_id, coalesce(regexp_replace(athlete, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS athlete, coalesce(regexp_replace(athlete_id, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS athlete_id, coalesce(regexp_replace(pos, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS pos, coalesce(regexp_replace(medal, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS medal, coalesce(regexp_replace(is_team_sport, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS is_team_sport FROM athlete_event_results),
d AS (SELECT DISTINCT athlete_id, coalesce(regexp_replace(name, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS name, coalesce(regexp_replace(sex, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS sex, born, height, weight, coalesce(regexp_replace(country, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country, coalesce(regexp_replace(country_noc, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country_noc, coalesce(regexp_replace(description, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS description, coalesce(regexp_replace(special_notes, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS special_notes FROM athlete_bio_db)
SELECT r.sport, r.medal, d.sex, d.country_noc, avg(d.height) AS avg_height, avg(d.weight) AS avg_weight
FROM r JOIN d ON CAST(d.athlete_id AS VARCHAR) = r.athlete_id GROUP BY ALL
