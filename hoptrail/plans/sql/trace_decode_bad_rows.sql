SELECT seq, make_timestamp(ts) AS record_ts,
    CASE
        WHEN record_value IS NULL THEN 'no_value'
        WHEN NOT decodes THEN 'undecodable'
        WHEN trace_id IS NULL THEN 'no_id'
        WHEN trace_type IS NULL OR trace_type NOT IN ('SEND', 'ACK', 'CONSUME', 'COMMIT') THEN 'bad_type'
        ELSE 'bad_date'
    END AS reason,
    record_value
FROM raw_records
WHERE NOT (decodes AND well_formed)
