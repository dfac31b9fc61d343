-- uses: match_records
SELECT round, TRY_CAST(regexp_extract(round, '\d+') AS INT) AS round_no FROM match_records GROUP BY round
