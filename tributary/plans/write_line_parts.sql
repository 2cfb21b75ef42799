-- Every landed line, as read back from the written files.
SELECT line FROM text_lines
