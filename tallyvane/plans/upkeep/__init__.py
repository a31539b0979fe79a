"""Table maintenance: materialized views, column defaults, constraint checks and compression."""
