WITH marked AS (
    SELECT *,
        client_id IS DISTINCT FROM lag(client_id) OVER (
            PARTITION BY group_id, topic, partition_no
            ORDER BY us, seq
        ) AS starts
    FROM placed_traces
    WHERE trace_type = 'CONSUME' AND client_id IS NOT NULL
),
tenures AS (
    SELECT group_id, topic, partition_no, tenure_no, client_id, min(us) AS first_us, max(us) AS last_us,
        count(*) AS consumes, min(record_offset) AS min_offset, max(record_offset) AS max_offset
    FROM (
        SELECT *,
            count(*) FILTER (starts) OVER (PARTITION BY group_id, topic, partition_no ORDER BY us, seq) AS tenure_no
        FROM marked
    )
    GROUP BY ALL
)
SELECT group_id, topic, partition_no, tenure_no, client_id, make_timestamp(first_us) AS first_at,
    make_timestamp(last_us) AS last_at, consumes, min_offset, max_offset,
    (
        first_us - lag(last_us) OVER (PARTITION BY group_id, topic, partition_no ORDER BY tenure_no)
    ) // 1000 AS handover_ms
FROM tenures
