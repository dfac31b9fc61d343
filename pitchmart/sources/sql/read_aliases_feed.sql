-- uses: document_records
SELECT fetch_id, item ->> 'sourceName' AS sourceName, item ->> 'canonicalName' AS canonicalName
FROM document_records
WHERE feed = 'aliases'
