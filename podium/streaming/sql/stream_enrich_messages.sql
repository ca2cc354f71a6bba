-- Parsed messages enriched with the silver bio rows of their athlete.
WITH m AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN 1 END AS ok FROM result_messages),
p AS (SELECT *,
  CASE WHEN ok = 1 AND json_type(value, '$.athlete_id') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract(value, '$.athlete_id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract(value, '$.athlete_id') AS INTEGER) END AS athlete_id,
  CASE WHEN ok IS NULL THEN NULL WHEN json_type(value, '$.sport') = 'VARCHAR' THEN json_extract_string(value, '$.sport') WHEN json_type(value, '$.sport') IS NULL OR json_type(value, '$.sport') = 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.sport') AS VARCHAR) END AS sport,
  CASE WHEN ok IS NULL THEN NULL WHEN json_type(value, '$.medal') = 'VARCHAR' THEN json_extract_string(value, '$.medal') WHEN json_type(value, '$.medal') IS NULL OR json_type(value, '$.medal') = 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.medal') AS VARCHAR) END AS medal,
  CASE WHEN ok IS NULL THEN NULL WHEN json_type(value, '$.timestamp') = 'VARCHAR' THEN json_extract_string(value, '$.timestamp') WHEN json_type(value, '$.timestamp') IS NULL OR json_type(value, '$.timestamp') = 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.timestamp') AS VARCHAR) END AS ts_text,
  CASE WHEN ok = 1 AND json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract(value, '$.timestamp') AS BIGINT) * 1000) END AS ts_ms
 FROM m),
e AS (SELECT *, coalesce(
   CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END,
   CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%gZ') END,
   ts_ms) AS et, CAST(kafka_ts AS TIMESTAMP) AS kts FROM p),
b AS (SELECT DISTINCT coalesce(regexp_replace(athlete_id, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS athlete_id, coalesce(regexp_replace(name, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS name, coalesce(regexp_replace(sex, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS sex, coalesce(regexp_replace(born, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS born, coalesce(regexp_replace(height, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS height, coalesce(regexp_replace(weight, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS weight, coalesce(regexp_replace(country, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country, coalesce(regexp_replace(country_noc, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS country_noc, coalesce(regexp_replace(description, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS description, coalesce(regexp_replace(special_notes, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS special_notes FROM athlete_bio)
SELECT e.topic, e.partition, e."offset", e.athlete_id, e.sport, e.medal, e.ts_text AS timestamp, b.sex, b.country_noc, b.height, b.weight
FROM e JOIN b ON CAST(e.athlete_id AS VARCHAR) = b.athlete_id
