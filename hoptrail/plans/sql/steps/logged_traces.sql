-- The well-formed traces of the JSON trace topic.
SELECT *
FROM raw_records
WHERE decodes AND well_formed
