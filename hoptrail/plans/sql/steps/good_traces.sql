-- The well-formed raw traces.
SELECT *
FROM dated_traces
WHERE well_formed
