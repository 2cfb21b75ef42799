"""Writers for files, search indexes, key-value lists, JDBC tables and rows."""
