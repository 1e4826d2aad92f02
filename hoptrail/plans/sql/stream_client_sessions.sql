SELECT client_id, make_timestamp(min(us)) AS started_at, make_timestamp(max(us)) AS ended_at,
    count(*) FILTER (trace_type = 'SEND') AS sends, count(*) FILTER (trace_type = 'ACK') AS acks,
    count(*) FILTER (trace_type = 'CONSUME') AS consumes, count(*) FILTER (trace_type = 'COMMIT') AS commits
FROM (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY client_id ORDER BY us, seq) AS session
    FROM (
        SELECT *, us - lag(us) OVER (PARTITION BY client_id ORDER BY us, seq) AS pause
        FROM first_traces
        WHERE client_id IS NOT NULL
    )
)
GROUP BY client_id, session
