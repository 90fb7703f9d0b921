"""DataFrame building blocks: cleaning, returns, aggregates, ordering and profiles."""
