-- Number of landed text lines.
SELECT count(*) AS line_count FROM text_lines
