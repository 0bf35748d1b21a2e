SELECT * FROM dump_faults
UNION ALL
SELECT line_id, table_name, 'unique', c
FROM dump_lines, unnest([key_column, if(table_name = 'app_users', 'email', NULL)]) u(c)
WHERE f[c] IS NOT NULL
QUALIFY line_id > min(line_id) OVER (PARTITION BY table_name, c, f[c])
UNION ALL
SELECT line_id, table_name, 'foreign_key', 'user_id'
FROM dump_lines
ANTI JOIN (SELECT line_key FROM dump_lines WHERE table_name = 'app_users'
           UNION SELECT user_id FROM app_users) USING (line_key)
WHERE table_name = 'user_profiles' AND line_key IS NOT NULL
