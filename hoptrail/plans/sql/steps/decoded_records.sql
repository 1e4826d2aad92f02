-- The records of both JSON topics, told apart by ``source_topic``.
SELECT source_topic, seq, record_ts, record_value, decodes, fields[1] AS trace_id, fields[2] AS trace_type,
    fields[3] AS topic, try_cast(fields[8] AS INTEGER) AS partition_no,
    try_cast(fields[9] AS BIGINT) AS record_offset, fields[4] AS correlation_id, fields[5] AS client_id,
    fields[6] AS group_id, fields[7] AS trace_date, try_cast(fields[10] AS BIGINT) AS duration_ms
FROM (
    SELECT *,
        json_extract_string(
            object,
            [
                'id', 'type', 'topic', 'correlationId', 'clientId', 'groupId', 'date', 'partition', 'offset',
                'durationMs'
            ]
        ) AS fields,
        json_type(object, ['id', 'type', 'topic', 'correlationId', 'clientId', 'groupId', 'date']) AS text_types,
        json_type(object, ['partition', 'offset', 'durationMs']) AS number_types,
        coalesce(json_type(object) = 'OBJECT', false)
            AND len(list_filter(text_types, lambda t: t NOT IN ('VARCHAR', 'NULL'))) = 0
            AND len(list_filter(number_types, lambda t: t NOT IN ('BIGINT', 'UBIGINT', 'NULL'))) = 0
            AND (fields[8] IS NULL) = (try_cast(fields[8] AS INTEGER) IS NULL)
            AND (fields[9] IS NULL) = (try_cast(fields[9] AS BIGINT) IS NULL)
            AND (fields[10] IS NULL) = (try_cast(fields[10] AS BIGINT) IS NULL) AS decodes
    FROM (
        SELECT *, CASE WHEN json_valid(record_value) THEN record_value END AS object
        FROM (
            SELECT '_tracing' AS source_topic, *
            FROM trace_log
            UNION ALL
            SELECT '_aggregatedTrace', *
            FROM aggregated_log
        )
    )
)
