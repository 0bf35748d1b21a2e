-- The dumped lines without faults.
SELECT * FROM dump_lines ANTI JOIN dump_faults USING (line_id)
