WITH repeats AS (
    SELECT *, lag(us) OVER w AS previous_us, lag(client_id) OVER w AS previous_client
    FROM placed_traces
    WHERE trace_type = 'CONSUME'
    WINDOW w AS (PARTITION BY topic, partition_no, record_offset, group_id ORDER BY us, seq)
    QUALIFY previous_us IS NOT NULL
),
explained AS (
    SELECT *,
        CASE
            WHEN client_id IS DISTINCT FROM previous_client THEN 'handover'
            WHEN EXISTS (
                FROM placed_traces m
                WHERE m.trace_type = 'COMMIT' AND m.group_id IS NOT DISTINCT FROM r.group_id AND m.topic = r.topic
                    AND m.partition_no = r.partition_no AND m.record_offset >= r.record_offset
                    AND m.us >= r.previous_us AND m.us < r.us
            ) THEN 'replay'
            ELSE 'retry'
        END AS cause
    FROM repeats r
)
SELECT group_id, topic, cause, count(*) AS repeats, count(DISTINCT (partition_no, record_offset)) AS records
FROM explained
GROUP BY ALL
