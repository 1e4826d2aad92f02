SELECT correlation_id, count(*) AS pairs, count(DISTINCT seq) AS sends,
    count(DISTINCT (topic, partition_no, record_offset)) AS messages, count(DISTINCT topic) AS topics,
    count(*) FILTER (meant_topic <> topic) AS cross_topic_pairs
FROM first_send_pairs
GROUP BY ALL
HAVING count(*) > 1
