-- The well-formed documents of the enriched index.
SELECT *
FROM dated_documents
WHERE well_formed
