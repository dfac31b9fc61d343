-- The accepted records of the alias CSV files, each with the name of its file.
WITH lines AS (SELECT file_name, unnest(regexp_split_to_array(file_text, '\r?\n')[2:]) AS line FROM alias_files),
fields AS (
    SELECT file_name,
           [regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*)(?:,("(?:[^"]|"")*"|[^,]*))?', 1),
            regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*)(?:,("(?:[^"]|"")*"|[^,]*))?', 2)] AS written,
           [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') FOR field IN written] AS meant
    FROM lines
    WHERE line <> ''
)
SELECT file_name, meant[1] AS source_name, meant[2] AS canonical_name
FROM fields
WHERE greatest(length(meant[1]), length(meant[2]), 0) <= 100
