-- Exact repeats of bronze athlete_bio kept once.
SELECT DISTINCT * FROM athlete_bio
