WITH reads AS (SELECT *, date_trunc('hour', make_timestamp(us)) AS hour_start FROM timed_reads),
bad AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY group_id ORDER BY hour_start)) AS run
    FROM (
        SELECT group_id, hour_start
        FROM reads
        GROUP BY ALL
        HAVING 2 * count(*) FILTER (duration_ms > 60000) > count(*)
    )
)
SELECT b.group_id, min(b.hour_start) AS start_hour, count(DISTINCT b.hour_start) AS hours, count(*) AS consumes,
    count(*) FILTER (duration_ms > 60000) AS slow, count(DISTINCT topic) AS topics, max(duration_ms) AS max_ms
FROM bad b
JOIN reads r ON r.group_id IS NOT DISTINCT FROM b.group_id AND r.hour_start = b.hour_start
GROUP BY b.group_id, run
