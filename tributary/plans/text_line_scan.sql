-- Every landed line unchanged.
SELECT file_name, line_no, arrived_at, line FROM text_lines
