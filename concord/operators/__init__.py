"""DataFrame-to-DataFrame building blocks: conform, classify attempts, pair, check, summarise."""
