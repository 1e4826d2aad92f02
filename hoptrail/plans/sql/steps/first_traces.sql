-- The well-formed raw traces without redeliveries.
SELECT *
FROM good_traces
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY seq) = 1
