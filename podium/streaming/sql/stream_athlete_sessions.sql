-- Activity sessions per athlete: redeliveries once, a new session after more than 30 minutes of silence.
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
   ts_ms) AS et, CAST(kafka_ts AS TIMESTAMP) AS kts FROM p)
, d AS (SELECT DISTINCT ON (topic, key, value) * FROM e WHERE athlete_id IS NOT NULL AND et IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(et) - lag(epoch_us(et)) OVER (PARTITION BY athlete_id ORDER BY et) <= 1800000000 THEN 0 ELSE 1 END AS new FROM d),
s AS (SELECT *, sum(new) OVER (PARTITION BY athlete_id ORDER BY et ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT athlete_id, min(et) AS session_start, max(et) + INTERVAL 30 MINUTE AS session_end, count(*) AS messages, count(DISTINCT sport) AS sports FROM s GROUP BY athlete_id, sid