-- Restored message rows equal the database table, repeats included.
SELECT * FROM athlete_bio_db
