-- uses: read_aliases_feed, latest_documents
SELECT sourceName AS source_name, canonicalName AS canonical_name
FROM read_aliases_feed SEMI JOIN latest_documents USING (fetch_id)
