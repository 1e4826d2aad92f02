-- Each first delivery of a send with every message that it pairs with.
SELECT s.seq, s.trace_id, s.trace_type, m.topic, m.partition_no, m.record_offset, s.correlation_id, s.client_id,
    s.group_id, s.trace_date, s.us, s.topic AS meant_topic, greatest(s.ts, m.ts) AS pair_us
FROM first_traces s
JOIN stored_messages m ON m.subscribed AND m.correlation_id = s.correlation_id AND abs(m.ts - s.ts) <= 300e6
WHERE s.trace_type = 'SEND'
