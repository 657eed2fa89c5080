"""End-to-end jobs: read a folder of tables, return one query result."""
