"""DataFrame -> DataFrame operators: cleaning, deduplication, profiling, aggregates, checks."""
