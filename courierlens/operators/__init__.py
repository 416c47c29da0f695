"""General DataFrame operators: lookups, ranks, running shares, top-k, dedupe, fits."""
