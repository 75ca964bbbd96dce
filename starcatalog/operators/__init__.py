"""Table-level operators: deduplication, cleaning, exploding, surrogate keys, reports."""
