SELECT client_id, count(*) AS samples, count(*) FILTER (lead_ms < 0) AS impossible, min(lead_ms) AS min_lead_ms,
    list_sort(list(lead_ms))[(count(*) + 1) // 2] AS p50_lead_ms
FROM (
    SELECT client_id, (t.us - m.ts) // 1000 AS lead_ms
    FROM first_traces t
    JOIN stored_messages m USING (topic, partition_no, record_offset)
    WHERE trace_type IN ('ACK', 'CONSUME') AND client_id IS NOT NULL
)
GROUP BY ALL
