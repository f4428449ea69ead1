"""Column-level helpers: scalar expressions and the SQLite-to-Spark type mapping."""
