"""Table operators: deduplication, validity ranges, surrogate keys, lookups and audit logging."""
