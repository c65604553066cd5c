"""Table operators: relational helpers, statistics, data quality, text counts and cells."""
