-- uses: alias_file_records
SELECT source_name, canonical_name FROM alias_file_records
