SELECT seq, trace_id, topic, correlation_id, client_id, make_timestamp(ts) AS record_ts,
    if(seq IN (SELECT seq FROM send_pairs), 'not_acked', 'not_stored') AS reason
FROM good_traces
WHERE trace_type = 'SEND' AND seq NOT IN (SELECT partner_seq FROM enriched_traces WHERE trace_type = 'ACK')
