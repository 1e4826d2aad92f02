SELECT limit_s, count(s.seq) AS sends, count(*) FILTER (near >= 1) AS matched,
    count(*) FILTER (near >= 2) AS ambiguous, coalesce(sum(near), 0)::BIGINT AS pairs
FROM (SELECT unnest([1, 10, 60, 120, 300, 600, 3600, 86400]) AS limit_s) limits
LEFT JOIN (
    SELECT s.seq, limit_s, count(m.ts) FILTER (abs(m.ts - s.ts) <= limit_s * 1e6) AS near
    FROM (SELECT *, unnest([1, 10, 60, 120, 300, 600, 3600, 86400]) AS limit_s FROM first_traces) s
    LEFT JOIN stored_messages m ON m.subscribed AND m.correlation_id = s.correlation_id
    WHERE s.trace_type = 'SEND' AND s.correlation_id IS NOT NULL
    GROUP BY ALL
) s USING (limit_s)
GROUP BY ALL
