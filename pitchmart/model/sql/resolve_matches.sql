-- uses: resolved_records
SELECT resolved.* FROM resolved_records
