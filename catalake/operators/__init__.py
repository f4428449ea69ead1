"""DataFrame operators: joins, aggregates, set operations and data-quality checks."""
