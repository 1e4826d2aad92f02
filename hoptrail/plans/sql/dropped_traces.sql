SELECT *
FROM (
    SELECT seq, trace_id, trace_type, client_id,
        CASE
            WHEN NOT well_formed THEN 'ill_formed'
            WHEN trace_type = 'SEND' THEN CASE
                WHEN correlation_id IS NULL THEN 'no_correlation_id'
                WHEN NOT EXISTS (
                    FROM stored_messages m
                    WHERE m.subscribed AND m.correlation_id = t.correlation_id
                ) THEN 'no_message'
                WHEN seq NOT IN (SELECT seq FROM send_pairs) THEN 'message_too_far'
            END
            WHEN trace_type = 'ACK' THEN CASE
                WHEN NOT EXISTS (
                    FROM send_pairs p
                    WHERE p.topic = t.topic AND p.partition_no = t.partition_no
                        AND p.record_offset = t.record_offset
                ) THEN 'no_send'
                WHEN seq NOT IN (SELECT seq FROM enriched_traces) THEN 'send_too_far'
            END
        END AS reason
    FROM dated_traces t
)
WHERE reason IS NOT NULL
