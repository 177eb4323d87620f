"""DataFrame operators: parsing, validation, enrichment, metrics, sequences,
windows, live-view metrics, history and deduplication."""
