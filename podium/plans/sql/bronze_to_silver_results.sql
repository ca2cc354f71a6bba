-- Silver athlete_event_results: cleaned text, exact repeats once.
SELECT DISTINCT coalesce(regexp_replace(edition, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS edition, coalesce(regexp_replace(edition_id, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS edition_id, coalesce(regexp_replace(country_noc, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country_noc, coalesce(regexp_replace(sport, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS sport, coalesce(regexp_replace(event, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS event, coalesce(regexp_replace(result_id, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS result_id, coalesce(regexp_replace(athlete, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS athlete, coalesce(regexp_replace(athlete_id, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS athlete_id, coalesce(regexp_replace(pos, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS pos, coalesce(regexp_replace(medal, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS medal, coalesce(regexp_replace(is_team_sport, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS is_team_sport FROM athlete_event_results
