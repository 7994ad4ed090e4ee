"""DataFrame -> DataFrame operators: cleaning, keyed merges, keys, checks, enrichment."""
