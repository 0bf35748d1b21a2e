-- The first valid line for each key of each table.
SELECT * FROM valid_lines QUALIFY line_id = min(line_id) OVER (PARTITION BY table_name, line_key)
