"""DataFrame-to-DataFrame operators: enrichment, metrics, reports and checks."""
