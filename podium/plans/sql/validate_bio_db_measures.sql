-- Every database row with the first reason it fails to load, NULL when it passes.
SELECT *, CASE WHEN athlete_id IS NULL THEN 'null_id' WHEN athlete_id < 1 THEN 'bad_id'
  WHEN height IS NOT NULL AND (isnan(height) OR height NOT BETWEEN 100 AND 250) THEN 'bad_height'
  WHEN weight IS NOT NULL AND (isnan(weight) OR weight NOT BETWEEN 20 AND 250) THEN 'bad_weight' END AS reason
FROM athlete_bio_db
