SELECT time_bucket(INTERVAL 5 MINUTE, make_timestamp(us)) - to_minutes(back) AS window_start, trace_type, topic,
    count(*) AS documents, count(duration_ms) AS timed, avg(duration_ms) AS avg_ms, max(duration_ms) AS max_ms
FROM (
    SELECT *, unnest([0, 5, 10]) AS back
    FROM (SELECT * FROM aggregated_records QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY seq DESC) = 1)
)
WHERE well_formed AND trace_type <> 'SEND'
GROUP BY ALL
