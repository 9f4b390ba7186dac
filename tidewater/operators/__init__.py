"""DataFrame-to-DataFrame operators: incremental loading, merges, normalisation, accounting."""
