SELECT client_id, count(*) AS traces, count(*) FILTER (fate = 'no_id') AS no_id,
    count(*) FILTER (fate = 'bad_type') AS bad_type, count(*) FILTER (fate = 'bad_date') AS bad_date,
    count(*) FILTER (fate = 'repeated') AS repeated, count(*) FILTER (fate = 'usable') AS usable
FROM (
    SELECT client_id,
        CASE
            WHEN trace_id IS NULL THEN 'no_id'
            WHEN trace_type IS NULL OR trace_type NOT IN ('SEND', 'ACK', 'CONSUME', 'COMMIT') THEN 'bad_type'
            WHEN us IS NULL THEN 'bad_date'
            WHEN seq IN (SELECT seq FROM first_traces) THEN 'usable'
            ELSE 'repeated'
        END AS fate
    FROM dated_traces
)
GROUP BY ALL
