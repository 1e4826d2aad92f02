-- The well-formed traces of the JSON trace topic without redeliveries.
SELECT *
FROM logged_traces
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY seq) = 1
