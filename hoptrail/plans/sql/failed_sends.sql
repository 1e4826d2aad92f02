SELECT client_id, topic, date_trunc('hour', make_timestamp(us)) AS hour_start, count(*) AS acks,
    count(*) FILTER (record_offset < 0) AS failed,
    make_timestamp(min(us) FILTER (record_offset < 0)) AS first_failed_at, failed / count(*) AS failure_rate
FROM first_traces
WHERE trace_type = 'ACK'
GROUP BY 1, 2, 3
HAVING failed > 0
