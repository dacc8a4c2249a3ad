"""Star schema exports: a denormalized table, a compacted layout and a SQL database."""
