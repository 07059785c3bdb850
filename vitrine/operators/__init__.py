"""DataFrame-to-DataFrame operators for decoding, enrichment and reports."""
