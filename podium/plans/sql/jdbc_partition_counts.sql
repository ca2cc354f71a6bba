-- Rows per range of a 10-way range-partitioned read of athlete_bio_db, bounds 1 and 1 000 000.
WITH r AS (
  SELECT CASE WHEN athlete_id IS NULL THEN 0 ELSE least(greatest(CAST(floor((athlete_id - 1) / 99999) AS BIGINT), 0), 9) END AS range_index, athlete_id
  FROM athlete_bio_db),
c AS (SELECT range_index, count(*) AS rows, count(*) FILTER (WHERE athlete_id IS NULL) AS null_ids, min(athlete_id) AS min_id, max(athlete_id) AS max_id FROM r GROUP BY 1)
SELECT CAST(i.range_index AS INTEGER) AS range_index, coalesce(c.rows, 0) AS rows, coalesce(c.null_ids, 0) AS null_ids, c.min_id, c.max_id
FROM (SELECT range AS range_index FROM range(10)) i LEFT JOIN c USING (range_index)
