-- uses: resolved_records
SELECT record_id, resolved.* FROM resolved_records
