SELECT trace_id,
    json_merge_patch(
        '{}',
        {
            'topic': topic, 'partition': partition_no, 'offset': record_offset,
            'groupId': if(trace_type = 'COMMIT', group_id, NULL)
        }::JSON
    )::VARCHAR AS record_key,
    json_merge_patch(
        '{}',
        {
            'id': trace_id, 'type': trace_type, 'topic': topic, 'partition': partition_no, 'offset': record_offset,
            'correlationId': correlation_id, 'clientId': client_id, 'groupId': group_id, 'date': trace_date,
            'durationMs': duration_ms
        }::JSON
    )::VARCHAR AS record_value
FROM trace_index
