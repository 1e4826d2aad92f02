SELECT index_name, if(trace_type IN ('SEND', 'ACK', 'CONSUME', 'COMMIT'), trace_type, 'OTHER') AS kind,
    count(*) AS documents
FROM (SELECT 'trace' AS index_name, trace_type FROM trace_index UNION ALL SELECT 'rawtrace', trace_type FROM traces)
GROUP BY ALL
UNION ALL
SELECT 'trace', 'ALL', count(*)
FROM trace_index
UNION ALL
SELECT 'rawtrace', 'ALL', count(*)
FROM traces
