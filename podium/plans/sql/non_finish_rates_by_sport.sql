-- Per sport: share of entries that did not finish, did not start or were disqualified.
WITH d AS (SELECT DISTINCT * FROM athlete_event_results),
p AS (SELECT trim(sport) AS sport, upper(trim(pos)) AS p FROM d)
SELECT sport, count(*) AS entries, count(*) FILTER (WHERE p='DNF') AS dnf, count(*) FILTER (WHERE p='DNS') AS dns,
  count(*) FILTER (WHERE p IN ('DQ','DSQ')) AS dq,
  (count(*) FILTER (WHERE p='DNF') + count(*) FILTER (WHERE p='DNS') + count(*) FILTER (WHERE p IN ('DQ','DSQ'))) / count(*) AS non_finish_share
FROM p WHERE sport IS NOT NULL AND sport <> '' GROUP BY sport
