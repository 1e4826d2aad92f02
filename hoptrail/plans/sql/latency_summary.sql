SELECT date_trunc('hour', make_timestamp(us)) AS hour_start, topic, group_id, count(*) AS consumes,
    count(duration_ms) AS timed, avg(duration_ms) AS avg_ms,
    list_sort(list(duration_ms))[(50 * count(duration_ms) + 99) // 100] AS p50_ms,
    list_sort(list(duration_ms))[(95 * count(duration_ms) + 99) // 100] AS p95_ms, max(duration_ms) AS max_ms
FROM good_documents
WHERE trace_type = 'CONSUME'
GROUP BY ALL
