SELECT partner_seq AS from_seq, seq AS to_seq, trace_type, topic, duration_ms
FROM enriched_traces
WHERE duration_ms IS NOT NULL
