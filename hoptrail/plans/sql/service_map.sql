SELECT producer_id, topic, group_id, count(*) AS consumes, count(DISTINCT (partition_no, record_offset)) AS records,
    count(DISTINCT client_id) AS consumers, make_timestamp(min(us)) AS first_at, make_timestamp(max(us)) AS last_at
FROM placed_traces
LEFT JOIN (
    SELECT topic, partition_no, record_offset, first(client_id ORDER BY us, seq) AS producer_id
    FROM placed_traces
    WHERE trace_type = 'ACK'
    GROUP BY ALL
) USING (topic, partition_no, record_offset)
WHERE trace_type = 'CONSUME'
GROUP BY ALL
