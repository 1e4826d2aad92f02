-- The records of the aggregated topic that decode.
SELECT *
FROM dated_records
WHERE source_topic = '_aggregatedTrace' AND decodes
