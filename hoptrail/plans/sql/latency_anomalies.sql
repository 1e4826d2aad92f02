WITH reads AS (
    SELECT *, ln(1 + duration_ms::DOUBLE) AS x, us < epoch_us(TIMESTAMP '2025-02-10') AS trains
    FROM timed_reads
    WHERE duration_ms >= 0
),
baselines AS (
    SELECT topic, group_id, list_sort(list(duration_ms))[(count(*) + 1) // 2] AS baseline_ms, list(x) AS xs
    FROM reads
    WHERE trains
    GROUP BY ALL
    HAVING count(*) >= 5
),
spreads AS (
    SELECT *, ln(1 + baseline_ms::DOUBLE) AS m,
        greatest(list_sort([abs(v - m) FOR v IN xs])[(len(xs) + 1) // 2], 0.1) AS s
    FROM baselines
)
SELECT trace_id, r.topic, r.group_id, duration_ms, baseline_ms, (x - m) / s AS score, (x - m) / s > 5 AS anomalous
FROM reads r
LEFT JOIN spreads b ON b.topic IS NOT DISTINCT FROM r.topic AND b.group_id IS NOT DISTINCT FROM r.group_id
WHERE NOT trains
