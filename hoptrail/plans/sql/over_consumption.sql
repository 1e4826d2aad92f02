SELECT topic, partition_no, record_offset, group_id, count(*) AS consumes, count(DISTINCT client_id) AS clients,
    make_timestamp(min(us)) AS first_at, make_timestamp(max(us)) AS last_at
FROM placed_traces
WHERE trace_type = 'CONSUME'
GROUP BY ALL
HAVING count(*) > 1
