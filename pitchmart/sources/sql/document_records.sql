-- Every record of every well-formed document, as JSON.
SELECT fetch_id, feed, unnest(CASE json_type(doc) WHEN 'ARRAY' THEN doc -> '$[*]' WHEN 'OBJECT' THEN [doc] END) AS item
FROM (SELECT fetch_id, feed, CAST(if(json_valid(body), body, NULL) AS JSON) AS doc FROM feed_documents)
