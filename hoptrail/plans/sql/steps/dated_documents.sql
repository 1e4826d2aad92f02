-- ``us`` is the client's date in microseconds.
SELECT *,
    us IS NOT NULL AND trace_id IS NOT NULL
        AND coalesce(trace_type IN ('SEND', 'ACK', 'CONSUME', 'COMMIT'), false) AS well_formed
FROM (
    SELECT *,
        CASE
            WHEN regexp_full_match(trace_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z')
                AND trace_date NOT LIKE '0000%' THEN epoch_us(
                    try_cast(left(rtrim(trace_date, 'Z'), 26) AS TIMESTAMP)
                )
        END AS us
    FROM trace_index
)
