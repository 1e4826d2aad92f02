WITH RECURSIVE links AS (
    SELECT DISTINCT c.topic AS source_topic, s.topic AS target_topic
    FROM first_traces c
    JOIN first_traces s USING (client_id, correlation_id)
    WHERE c.trace_type = 'CONSUME' AND s.trace_type = 'SEND' AND s.us >= c.us AND c.topic IS NOT NULL
        AND s.topic IS NOT NULL
),
chains AS (
    SELECT *, 1 AS hops
    FROM links
    UNION
    SELECT c.source_topic, l.target_topic, hops + 1
    FROM chains c
    JOIN links l ON l.source_topic = c.target_topic
    WHERE hops < (SELECT count(DISTINCT target_topic) FROM links)
)
SELECT source_topic, target_topic, min(hops) AS hops,
    EXISTS (FROM chains b WHERE b.source_topic = c.target_topic AND b.target_topic = c.source_topic) AS in_loop
FROM chains c
GROUP BY source_topic, target_topic
