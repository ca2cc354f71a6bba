-- Result message bodies parsed: 32-bit integer id, text members as text or their JSON text.
WITH m AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN 1 END AS ok FROM result_messages)
SELECT topic, partition, "offset", kafka_ts,
  CASE WHEN ok = 1 AND json_type(value, '$.athlete_id') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract(value, '$.athlete_id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract(value, '$.athlete_id') AS INTEGER) END AS athlete_id,
  CASE WHEN ok IS NULL THEN NULL WHEN json_type(value, '$.sport') = 'VARCHAR' THEN json_extract_string(value, '$.sport') WHEN json_type(value, '$.sport') IS NULL OR json_type(value, '$.sport') = 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.sport') AS VARCHAR) END AS sport, CASE WHEN ok IS NULL THEN NULL WHEN json_type(value, '$.medal') = 'VARCHAR' THEN json_extract_string(value, '$.medal') WHEN json_type(value, '$.medal') IS NULL OR json_type(value, '$.medal') = 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.medal') AS VARCHAR) END AS medal, CASE WHEN ok IS NULL THEN NULL WHEN json_type(value, '$.timestamp') = 'VARCHAR' THEN json_extract_string(value, '$.timestamp') WHEN json_type(value, '$.timestamp') IS NULL OR json_type(value, '$.timestamp') = 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.timestamp') AS VARCHAR) END AS timestamp
FROM m
