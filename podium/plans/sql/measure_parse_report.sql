-- For bio height and weight: values read as numbers before and after cleaning.
WITH v AS (SELECT 'height' AS column_name, height AS v FROM athlete_bio UNION ALL SELECT 'weight', weight FROM athlete_bio),
n AS (SELECT column_name, v, TRY_CAST(v AS DOUBLE) AS raw, TRY_CAST(regexp_replace(v, '[^a-zA-Z0-9,.''" ]', '', 'g') AS DOUBLE) AS clean FROM v)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS null_values,
  count(*) FILTER (WHERE v IS NOT NULL AND raw IS NOT NULL) AS numeric_raw,
  count(*) FILTER (WHERE v IS NOT NULL AND clean IS NOT NULL) AS numeric_clean,
  count(*) FILTER (WHERE raw IS NOT NULL AND clean IS NOT NULL AND raw <> clean) AS changed_value,
  count(*) FILTER (WHERE v IS NOT NULL AND raw IS NULL AND clean IS NOT NULL) AS gained_by_clean,
  count(*) FILTER (WHERE v IS NOT NULL AND raw IS NOT NULL AND clean IS NULL) AS lost_by_clean
FROM n GROUP BY column_name
