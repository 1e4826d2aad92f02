SELECT index_name, trace_type, client_id,
    CAST(row_number() OVER (asked ORDER BY us, trace_id) AS INTEGER) AS hit, trace_id, make_timestamp(us) AS trace_ts,
    count(*) OVER asked AS matches, documents
FROM (
    SELECT 'rawtrace' AS index_name, *, count(*) OVER () AS documents
    FROM raw_records
    WHERE decodes
    UNION ALL
    SELECT 'trace', *, count(*) OVER ()
    FROM raw_records
    WHERE seq IN (SELECT max(seq) FROM enriched_logged_traces GROUP BY trace_id)
)
WHERE well_formed AND client_id IS NOT NULL
WINDOW asked AS (PARTITION BY index_name, trace_type, client_id)
QUALIFY hit <= 10
