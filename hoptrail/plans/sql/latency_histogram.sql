SELECT *,
    sum(documents) OVER (
        PARTITION BY trace_type, topic
        ORDER BY from_ms
    ) / sum(documents) OVER (PARTITION BY trace_type, topic) AS cumulative_share
FROM (
    SELECT trace_type, topic,
        if(
            duration_ms > 0, list_max([1::BIGINT << n FOR n IN range(63) IF 1::BIGINT << n <= duration_ms]),
            sign(duration_ms)
        ) AS from_ms,
        count(*) AS documents
    FROM good_documents
    WHERE duration_ms IS NOT NULL
    GROUP BY ALL
)
