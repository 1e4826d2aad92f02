SELECT topic, make_timestamp(ts)::DATE AS stored_day, count(*) AS messages, count(*) FILTER (stage >= 1) AS tagged,
    count(*) FILTER (stage >= 2) AS sent, count(*) FILTER (stage >= 3) AS acked,
    count(*) FILTER (stage >= 4) AS consumed, count(*) FILTER (stage >= 5) AS committed
FROM (
    SELECT *,
        CASE
            WHEN correlation_id IS NULL THEN 0
            WHEN sent_us IS NULL THEN 1
            WHEN acked_us IS NULL THEN 2
            WHEN consumes = 0 THEN 3
            WHEN committed_groups = 0 THEN 4
            ELSE 5
        END AS stage
    FROM lifecycles
)
GROUP BY ALL
