WITH RECURSIVE seen AS (
    SELECT topic, partition_no, record_offset, correlation_id
    FROM stored_messages
    WHERE correlation_id IS NOT NULL
    UNION
    SELECT topic, partition_no, record_offset, correlation_id
    FROM placed_traces
    WHERE trace_type = 'CONSUME' AND correlation_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.correlation_id AS a, b.correlation_id AS b
    FROM seen a
    JOIN seen b USING (topic, partition_no, record_offset)
),
reached AS (
    SELECT a AS correlation_id, a AS label
    FROM links
    UNION
    SELECT b, label
    FROM reached
    JOIN links ON a = correlation_id
    WHERE label < b
)
SELECT *, count(*) OVER (PARTITION BY flow_id) AS flow_size
FROM (SELECT correlation_id, min(label) AS flow_id FROM reached GROUP BY ALL)
