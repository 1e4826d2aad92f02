WITH flights AS (
    SELECT client_id, duration_ms, us - 1000 * duration_ms AS start_us, us AS end_us
    FROM good_documents
    WHERE trace_type = 'ACK' AND client_id IS NOT NULL AND duration_ms BETWEEN 1 AND 86400000
),
levels AS (
    SELECT *,
        (
            SELECT count(*)
            FROM flights o
            WHERE o.client_id = f.client_id AND o.start_us <= f.start_us AND f.start_us < o.end_us
        ) AS level
    FROM flights f
)
SELECT client_id, count(*) AS acks, avg(duration_ms) AS avg_ms, max(duration_ms) AS max_ms, max(level) AS peak,
    make_timestamp(first(start_us ORDER BY level DESC, start_us)) AS peak_at
FROM levels
GROUP BY ALL
