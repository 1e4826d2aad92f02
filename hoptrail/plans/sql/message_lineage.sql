WITH RECURSIVE nodes AS (
    SELECT {'topic': topic, 'partition_no': partition_no, 'record_offset': record_offset} AS place, correlation_id,
        ts,
        (
            SELECT first(client_id ORDER BY us, seq)
            FROM placed_traces a
            WHERE a.trace_type = 'ACK' AND a.topic = m.topic AND a.partition_no = m.partition_no
                AND a.record_offset = m.record_offset
        ) AS writer,
        (
            SELECT list(DISTINCT client_id)
            FROM placed_traces c
            WHERE c.trace_type = 'CONSUME' AND c.topic = m.topic AND c.partition_no = m.partition_no
                AND c.record_offset = m.record_offset
        ) AS readers
    FROM stored_messages m
    WHERE correlation_id IS NOT NULL
),
parents AS (
    SELECT n.place, p.place AS parent
    FROM nodes n
    LEFT JOIN nodes p ON p.correlation_id = n.correlation_id AND p.ts < n.ts AND list_contains(p.readers, n.writer)
    QUALIFY row_number() OVER (PARTITION BY n.place ORDER BY p.ts DESC, p.place DESC) = 1
),
tree AS (
    SELECT place, parent, place AS root, 0 AS depth
    FROM parents
    WHERE parent IS NULL
    UNION ALL
    SELECT c.place, c.parent, t.root, t.depth + 1
    FROM tree t
    JOIN parents c ON c.parent = t.place
)
SELECT place.topic, place.partition_no, place.record_offset, parent.topic AS parent_topic,
    parent.partition_no AS parent_partition_no, parent.record_offset AS parent_offset, root.topic AS root_topic,
    root.partition_no AS root_partition_no, root.record_offset AS root_offset, depth
FROM tree
