"""I/O for input tables, raw service replies, stored tables and relational databases."""
