WITH documents AS (
    SELECT index_name, trace_id, us,
        MAP {
            'trace_id': trace_id, 'trace_type': trace_type, 'topic': topic, 'correlation_id': correlation_id,
            'client_id': client_id, 'group_id': group_id, 'partition_no': partition_no::VARCHAR
        } AS fields
    FROM (
        SELECT 'trace' AS index_name, *
        FROM good_documents
        UNION ALL BY NAME
        SELECT 'rawtrace' AS index_name, *
        FROM good_traces
    )
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY us, trace_id))::INTEGER AS hit, trace_id,
    make_timestamp(us) AS trace_ts
FROM search_requests r
JOIN (SELECT *, unnest(map_entries(fields)) AS entry FROM documents) d ON d.index_name = r.index_name
    AND d.entry.key = field1 AND d.entry.value = value1
WHERE field2 IS NULL OR fields[field2] = value2
QUALIFY hit <= 10
