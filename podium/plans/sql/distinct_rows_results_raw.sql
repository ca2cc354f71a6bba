-- Exact repeats of bronze athlete_event_results kept once.
SELECT DISTINCT * FROM athlete_event_results
