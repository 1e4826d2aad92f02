SELECT correlation_id, row_number() OVER w AS step_no, count(*) OVER (PARTITION BY correlation_id) AS steps,
    trace_id, trace_type, topic, client_id, make_timestamp(us) AS trace_ts, (us - lag(us) OVER w) // 1000 AS gap_ms,
    (us - first_value(us) OVER w) // 1000 AS elapsed_ms
FROM good_documents
WHERE correlation_id IS NOT NULL
WINDOW w AS (PARTITION BY correlation_id ORDER BY us, trace_id)
