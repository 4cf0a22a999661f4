-- The markdown of each manual's latest entry.
SELECT id, entry_no, id || '.md' AS file_name, concat('# ', title, E'\n\n**ID:** ', id, E'\n\n', content) AS markdown
FROM manuals QUALIFY entry_no = max(entry_no) OVER (PARTITION BY id)
