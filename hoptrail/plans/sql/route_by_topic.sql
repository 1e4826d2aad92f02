SELECT source_topic, seq, if(source_topic = '_tracing', 'rawtrace', 'trace') AS index_name,
    if(source_topic = '_tracing', '_tracing+' || seq, trace_id) AS document_id
FROM decoded_records
WHERE decodes AND document_id IS NOT NULL
