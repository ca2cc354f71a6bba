WITH ids AS (
    SELECT kafka_ts,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.athlete_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(value, '$.athlete_id') AS INTEGER) END AS athlete_id
    FROM result_messages
),
ordered AS (
    SELECT athlete_id, kafka_ts,
           lead(kafka_ts) OVER (PARTITION BY athlete_id ORDER BY kafka_ts) AS next_ts,
           count(*) OVER (PARTITION BY athlete_id ORDER BY kafka_ts) AS messages
    FROM ids
    WHERE athlete_id IS NOT NULL
)
SELECT athlete_id, kafka_ts AS silent_since, kafka_ts + INTERVAL 72 HOURS AS alert_at, messages
FROM ordered
WHERE (next_ts IS NULL OR next_ts > kafka_ts + INTERVAL 72 HOURS)
  AND kafka_ts + INTERVAL 72 HOURS < (SELECT max(kafka_ts) FROM result_messages)
