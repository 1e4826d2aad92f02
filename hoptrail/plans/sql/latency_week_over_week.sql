WITH weeks AS (
    SELECT date_trunc('week', make_timestamp(us))::DATE AS week_start, topic, group_id, count(*) AS timed,
        list_sort(list(duration_ms))[(count(*) + 1) // 2] AS p50_ms
    FROM timed_reads
    GROUP BY ALL
)
SELECT w.*, p.p50_ms AS previous_p50_ms, if(p.p50_ms > 0, w.p50_ms / p.p50_ms, NULL) AS ratio
FROM weeks w
LEFT JOIN weeks p ON p.week_start = w.week_start - 7 AND p.topic IS NOT DISTINCT FROM w.topic
    AND p.group_id IS NOT DISTINCT FROM w.group_id
