-- All records of the JSON trace topic.
SELECT *
FROM dated_records
WHERE source_topic = '_tracing'
