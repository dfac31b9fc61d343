-- uses: document_matches
SELECT * EXCLUDE (ht, ft), to_json(ht)::VARCHAR AS ht_score, to_json(ft)::VARCHAR AS ft_score FROM document_matches
