"""DataFrame-to-DataFrame operators: deduplication, pairing of diff sides,
change classification, enrichment and snapshot-date resolution."""
