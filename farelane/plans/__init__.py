"""Jobs: each public function takes a session and a data folder and returns a DataFrame.

The per-module ``*_SQL`` constants restate what a job returns as plain SQL
over the same tables (DuckDB dialect); the test-suite runs both and compares.
"""
