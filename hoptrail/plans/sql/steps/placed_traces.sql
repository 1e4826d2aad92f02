-- The first deliveries whose place is known.
SELECT *
FROM first_traces
WHERE topic IS NOT NULL AND partition_no IS NOT NULL AND record_offset IS NOT NULL
