-- uses: latest_records
SELECT * FROM latest_records
