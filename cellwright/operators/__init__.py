"""DataFrame operators: cells, enrichment, document changes and search."""
